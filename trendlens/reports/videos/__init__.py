"""Video-level reports: time on chart, view growth, metadata changes and engagement."""
