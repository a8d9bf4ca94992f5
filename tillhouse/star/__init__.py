"""The star schema: table definitions, dimension and fact builders, and the query model for reports."""
