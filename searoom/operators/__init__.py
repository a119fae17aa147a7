"""Operators that stay distributed when data is skewed towards one vessel, location or message."""
