"""Punctuality metrics for carriers, routes and regions, computed from the flight record feed."""
