"""Denormalised, screened and labelled results, and the pipeline stages shared by other jobs."""
