"""Dashboard reports with exact results, grouped by subject."""
