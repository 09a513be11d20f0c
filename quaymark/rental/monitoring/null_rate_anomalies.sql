-- Nulls per day and column against the rate of the 14 days before.
WITH texts AS (
    SELECT last_update::DATE AS write_day, COLUMNS(* EXCLUDE (last_update))::VARCHAR
    FROM inventory
    WHERE last_update IS NOT NULL
),
daily AS (
    SELECT write_day, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (write_day))))
    GROUP BY ALL
)
SELECT *, sum(null_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
    baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / row_count) AS upper_limit,
    coalesce(null_rows / row_count > upper_limit, false) AS is_anomaly
FROM daily
WINDOW earlier AS (
    PARTITION BY column_name ORDER BY write_day
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
