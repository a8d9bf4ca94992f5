"""The warehouse's reporting layer: four views and thirteen summary tables."""
