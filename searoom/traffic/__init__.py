"""Aggregate traffic analysis: density, berth clusters and encounter groups."""
