"""Structured Streaming jobs that process daily files from a landing directory."""
