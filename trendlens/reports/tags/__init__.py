"""Reports on the tags and title words of trending videos."""
