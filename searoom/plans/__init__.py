"""The detection pipeline: stages, end-to-end jobs, and runs with alternative rules."""
