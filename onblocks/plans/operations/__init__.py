"""Analyses of delay causes and propagation at airports, along aircraft rotations and across connections."""
