"""Site-wide distributions and correlations."""
