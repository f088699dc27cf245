"""Approximate aggregations and sampling that trade bounded error for much smaller shuffles."""
