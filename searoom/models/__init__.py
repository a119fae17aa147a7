"""Models trained on the AIS feed. Each is saved to a folder and loaded from there for inference."""
