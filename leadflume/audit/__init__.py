"""Intermediate results of the fact build and reports, for tracing unexpected values to their root cause.

Each query returns the output of one pipeline step, using the same function as the full job.
"""
