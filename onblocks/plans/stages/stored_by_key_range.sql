SELECT *, len([point FOR point IN ['E', 'I', 'N', 'T'] IF point <= row_key])::INTEGER AS key_range FROM stored_flights
