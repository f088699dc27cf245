"""Reports on daily charts: top entries, movement and composition."""
