"""Counts and ranges by location, analyte and level set."""
