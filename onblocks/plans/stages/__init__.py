"""Intermediate results of the load and report pipelines, for tracing a reported value back to its source lines."""
