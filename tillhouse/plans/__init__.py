"""Multi-step batch pipelines that build and update the warehouse."""
