"""Spatial analysis of site data."""
