"""Readers for the laboratory tables and writers for job output."""
