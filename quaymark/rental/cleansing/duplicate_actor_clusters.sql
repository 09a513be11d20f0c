-- Each actor key and all that it reaches through shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT actor_id,
        lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family
    FROM actor
    WHERE actor_id IS NOT NULL
),
links AS (
    SELECT a.actor_id AS here, b.actor_id AS there
    FROM names AS a JOIN names AS b USING (given, family)
    WHERE given <> '' AND family <> ''
),
reached(actor_id, here) AS (
    SELECT actor_id, actor_id FROM names
    UNION
    SELECT actor_id, there FROM reached JOIN links USING (here)
)
SELECT actor_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
