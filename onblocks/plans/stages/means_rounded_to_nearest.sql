SELECT *, floor(mean_delay + 0.5)::INTEGER AS avg_delay FROM table_means
