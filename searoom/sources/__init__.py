"""Readers for input data and writers for result and intermediate tables."""
