"""Data quality audits that find missing or incorrect data before a map is rendered."""
