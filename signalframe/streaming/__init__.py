"""Structured Streaming jobs that keep the bar and indicator tables current."""
