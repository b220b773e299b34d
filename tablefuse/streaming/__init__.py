"""Structured Streaming jobs for arriving export files and corrections."""
