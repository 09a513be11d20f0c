-- Writes per day against the mean and deviation of the 14 days before.
WITH writes AS (
    SELECT 'film' AS table_name, last_update::DATE AS write_day FROM film
    UNION ALL
    SELECT 'film_actor' AS table_name, last_update::DATE AS write_day FROM film_actor
    UNION ALL
    SELECT 'inventory' AS table_name, last_update::DATE AS write_day FROM inventory
),
calendar AS (
    SELECT table_name,
        unnest(generate_series(min(write_day), max(write_day), INTERVAL 1 DAY))::DATE AS write_day
    FROM writes
    GROUP BY table_name
),
daily AS (
    SELECT calendar.*, count(writes.write_day) AS row_count
    FROM calendar LEFT JOIN writes USING (table_name, write_day)
    GROUP BY ALL
),
baselines AS (
    SELECT *,
        CASE WHEN count(*) OVER earlier = 14 THEN avg(row_count) OVER earlier END AS baseline_mean,
        CASE WHEN count(*) OVER earlier = 14 THEN stddev_samp(row_count) OVER earlier END
            AS baseline_stddev
    FROM daily
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY write_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
    CASE
        WHEN baseline_mean IS NULL THEN 'warming_up'
        WHEN row_count - baseline_mean > 3 * baseline_stddev THEN 'spike'
        WHEN baseline_mean - row_count > 3 * baseline_stddev THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM baselines
