SELECT * FROM stored_flights WHERE flight_year = '2007' AND cancelled = '0.00'
