"""Persisted tables that are updated incrementally, one batch of deliveries at a time."""
