WITH RECURSIVE routes AS (SELECT origin, dest, count(*) AS flights FROM flown WHERE origin <> dest GROUP BY ALL),
nodes AS (
    SELECT airport, sum(flights)::BIGINT AS departures, count(*) OVER () AS n
    FROM (SELECT origin AS airport, flights FROM routes UNION ALL SELECT dest, 0 FROM routes)
    GROUP BY airport
),
scores AS (
    SELECT 0 AS iteration, airport, departures, 1 / n AS score FROM nodes
    UNION ALL
    SELECT min(giver.iteration) + 1, taker.airport, taker.departures, 0.15 / n + 0.85 * sum(
        giver.score * if(giver.departures = 0, 1 / n, coalesce(routes.flights, 0) / giver.departures)
    )
    FROM scores AS giver
    JOIN nodes AS taker ON giver.iteration < 20
    LEFT JOIN routes ON routes.origin = giver.airport AND routes.dest = taker.airport
    GROUP BY taker.airport, taker.departures, n
)
SELECT airport, departures, score FROM scores WHERE iteration = 20
