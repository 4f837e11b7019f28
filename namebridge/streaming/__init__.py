"""Restartable Structured Streaming jobs for names, file deliveries and company register changes."""
