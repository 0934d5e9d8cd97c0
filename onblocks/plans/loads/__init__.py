"""Load, correct and scan the flight tables."""
