"""Structured Streaming jobs over charge lines as they load."""
