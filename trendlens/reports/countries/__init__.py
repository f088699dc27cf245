"""Reports on countries and the relationships between their charts."""
