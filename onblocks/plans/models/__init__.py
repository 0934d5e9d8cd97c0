"""Models that predict, explain, cluster and score delays."""
