SELECT *, ceil(mean_delay)::INTEGER AS avg_delay FROM csv_means
