"""Encounter exports: text reports, track CSVs and GeoJSON maps."""
