"""Batch jobs that write data: extract, load, repair, merge and publish."""
