WITH RECURSIVE routes AS (SELECT DISTINCT origin, dest FROM flown WHERE origin <> dest),
reached (origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM routes
    UNION ALL
    SELECT DISTINCT reached.origin, routes.dest, reached.legs + 1
    FROM reached
    JOIN routes ON routes.origin = reached.dest AND routes.dest <> reached.origin
    ANTI JOIN recurring.reached AS known ON known.origin = reached.origin AND known.dest = routes.dest
)
SELECT * FROM reached
