"""End-to-end jobs that write to caller-specified locations and report failures."""
