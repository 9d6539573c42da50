"""Structured Streaming jobs that incrementally process result and revision files.

Each call processes the files that have arrived since the last call with the same `output_dir`, and returns the
output table. Rows can arrive over a year late and must all be included, so no job drops data by watermark.
"""
