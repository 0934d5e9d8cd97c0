"""Reports of mean arrival delay per carrier and month, built from CSV lines, the keyed table or pre-keyed values."""
