"""Quality control checks for laboratory data."""
