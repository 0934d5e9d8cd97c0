"""Airline on-time analytics on Apache Spark: ingestion, delay reports, audits, network analysis and streaming."""

__version__ = "0.1.0"
