WITH late AS (
    SELECT record_id, origin, dep_delay, scheduled_at + to_minutes(dep_delay) AS left_at
    FROM flown
    WHERE dep_delay >= 15 AND origin IS NOT NULL AND scheduled_at IS NOT NULL
),
gaps AS (
    SELECT *, left_at - INTERVAL 60 MINUTE > lag(left_at) OVER (PARTITION BY origin ORDER BY left_at) AS follows_gap
    FROM late
),
bursts AS (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY origin ORDER BY left_at) AS burst FROM gaps)
SELECT origin, min(left_at) AS first_at, max(left_at) AS last_at, count(*) AS flights,
    sum(dep_delay)::BIGINT AS total_delay
FROM bursts
GROUP BY origin, burst
