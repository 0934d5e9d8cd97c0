"""Graph analyses of airports and routes. Each job aggregates the records into routes once, then iterates on those."""
