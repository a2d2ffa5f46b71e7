-- Every day from the earliest order through the run date, counted from 0.
WITH earliest AS (
    SELECT coalesce(min(ordered_at)::DATE, DATE '2020-10-01') AS first_day FROM food_order_header
)
SELECT first_day + step::INT AS calendar_date, step
FROM earliest, unnest(range(DATE '2025-10-01' - first_day + 1)) AS steps (step)
