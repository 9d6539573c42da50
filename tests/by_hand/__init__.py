"""Small tests with hand-calculated expected rows, mostly covering edge cases."""
