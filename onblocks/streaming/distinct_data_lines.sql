SELECT DISTINCT raw_line, carrier, flight_date FROM delivered_data
