"""Structured Streaming jobs over delivered lines and landings."""
