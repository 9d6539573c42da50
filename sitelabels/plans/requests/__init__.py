"""Resolve, validate and run saved report requests."""
