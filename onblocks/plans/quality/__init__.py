"""Data quality checks for deliveries, the keyed table and the flight record feed."""
