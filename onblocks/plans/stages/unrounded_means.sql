SELECT * FROM csv_means
