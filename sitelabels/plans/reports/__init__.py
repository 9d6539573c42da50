"""Map-label reports and their supporting tables."""
