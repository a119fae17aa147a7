"""Storage for intermediate results, persistent tables and published output."""
