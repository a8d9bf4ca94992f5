"""Data quality: source cleaning and audits, and star schema validation and reports."""
