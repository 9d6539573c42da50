"""Batch jobs.

Each takes a session and a `Source`, usually the folder of the input tables, and returns a DataFrame.
"""
