"""Reports on channels, identified by their stable id rather than their name."""
