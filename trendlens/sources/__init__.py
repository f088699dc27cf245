"""Data sources and sinks: the chart service, the raw zone and tables."""
