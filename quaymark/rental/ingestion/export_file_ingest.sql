-- Each exported line's outcome, and the values of those that load.
WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN
            CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END
        END AS record
    FROM film_export
),
decoded AS (
    SELECT *,
        CASE WHEN json_type(record, 'film_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'film_id' AS BIGINT) END AS film_id,
        CASE WHEN json_type(record, 'title') IN ('VARCHAR')
            THEN try_cast(record ->> 'title' AS VARCHAR) END AS title,
        CASE WHEN json_type(record, 'release_year') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'release_year' AS INTEGER) END AS release_year,
        CASE WHEN json_type(record, 'language_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'language_id' AS BIGINT) END AS language_id,
        CASE WHEN json_type(record, 'rental_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> 'rental_rate' AS DECIMAL(6, 2)) END AS rental_rate,
        CASE WHEN json_type(record, 'rating') IN ('VARCHAR')
            THEN try_cast(record ->> 'rating' AS VARCHAR) END AS rating
    FROM lines
),
judged AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN (film_id IS NULL AND json_type(record, 'film_id') <> 'NULL')
              OR (title IS NULL AND json_type(record, 'title') <> 'NULL')
              OR (release_year IS NULL AND json_type(record, 'release_year') <> 'NULL')
              OR (language_id IS NULL AND json_type(record, 'language_id') <> 'NULL')
              OR (rental_rate IS NULL AND json_type(record, 'rental_rate') <> 'NULL')
              OR (rating IS NULL AND json_type(record, 'rating') <> 'NULL') THEN 'bad_type'
            ELSE 'loaded'
        END AS outcome
    FROM decoded
)
SELECT line_id, outcome, film_id, title, release_year, language_id, rental_rate, rating
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'
