WITH months AS (
    SELECT carrier, flight_year, flight_month, flight_year::BIGINT * 12 + flight_month AS month_no,
        count(*) AS flights, sum(arr_delay_minutes) AS total, avg(arr_delay_minutes) AS mean_delay
    FROM arrived
    WHERE has_period
    GROUP BY ALL
)
SELECT this.carrier, this.flight_year, this.flight_month, this.flights, this.mean_delay,
    max(other.mean_delay) FILTER (other.month_no = this.month_no - 1) AS previous_month_delay,
    max(other.mean_delay) FILTER (other.month_no = this.month_no - 12) AS previous_year_delay,
    sum(other.total) FILTER (other.flight_year = this.flight_year)
        / sum(other.flights) FILTER (other.flight_year = this.flight_year) AS year_to_date_delay
FROM months AS this JOIN months AS other ON other.carrier = this.carrier AND other.month_no <= this.month_no
GROUP BY ALL
