"""Structured Streaming jobs over arriving comment exports."""
