"""Structured Streaming form of the daily load."""
