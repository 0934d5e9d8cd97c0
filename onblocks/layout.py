"""Schema of a flight CSV line."""

# The 55 fields in file order, with their target data types.
FIELD_TYPES = {
    "flight_year": "int",
    "flight_quarter": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "flight_date": "date",
    "carrier": "string",
    "airline_id": "bigint",
    "ticket_code": "string",
    "tail_num": "string",
    "flight_num": "string",
    "origin": "string",
    "origin_city": "string",
    "origin_state": "string",
    "origin_state_fips": "string",
    "origin_state_name": "string",
    "origin_wac": "int",
    "dest": "string",
    "dest_city": "string",
    "dest_state": "string",
    "dest_state_fips": "string",
    "dest_state_name": "string",
    "dest_wac": "int",
    "crs_dep_time": "string",
    "dep_time": "string",
    "dep_delay": "double",
    "dep_delay_minutes": "double",
    "dep_del15": "double",
    "dep_delay_group": "int",
    "dep_time_blk": "string",
    "taxi_out": "double",
    "wheels_off": "string",
    "wheels_on": "string",
    "taxi_in": "double",
    "crs_arr_time": "string",
    "arr_time": "string",
    "arr_delay": "double",
    "arr_delay_minutes": "double",
    "arr_del15": "double",
    "arr_delay_group": "int",
    "arr_time_blk": "string",
    "cancelled": "string",
    "cancellation_code": "string",
    "diverted": "string",
    "crs_elapsed_time": "double",
    "actual_elapsed_time": "double",
    "air_time": "double",
    "flight_count": "double",
    "distance": "double",
    "distance_group": "int",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
}

FIELDS = tuple(FIELD_TYPES)

# A usable line must contain every field up to and including this one. Lines with fewer fields count as short lines.
LAST_REQUIRED_FIELD = "cancelled"
REQUIRED_FIELD_COUNT = FIELDS.index(LAST_REQUIRED_FIELD) + 1

# Value of the first field in a header line.
HEADER_MARKER = "Year"

# Composite key that identifies a single flight.
FLIGHT_KEY = ("carrier", "flight_date", "flight_num", "origin", "dest")

# Causes that an arrival delay is attributed to. Each has a corresponding '<cause>_delay' field.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
