"""Time series analysis of concentrations."""
