"""Read-only data quality checks for the request log, the raw zone and the fact table."""
