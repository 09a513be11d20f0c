-- Pairs of folded titles at edit distance one, by brute force over code points.
WITH titles AS (
    SELECT lower(trim(title, ' ')) AS text, count(*) AS held
    FROM film
    WHERE trim(title, ' ') <> ''
    GROUP BY ALL
),
close AS (
    -- This distance counts bytes, and one code point has up to four.
    SELECT a.text AS title_a, b.text AS title_b, a.held AS rows_a, b.held AS rows_b
    FROM titles AS a JOIN titles AS b
        ON a.text < b.text AND abs(length(a.text) - length(b.text)) <= 1
    WHERE levenshtein(a.text, b.text) <= 4
)
SELECT DISTINCT close.*
FROM close, unnest(range(greatest(length(title_a), length(title_b)))) AS edits(kept)
WHERE left(title_a, kept) = left(title_b, kept)
  AND (substr(title_a, kept + 2) IN (substr(title_b, kept + 1), substr(title_b, kept + 2))
       OR substr(title_a, kept + 1) = substr(title_b, kept + 2))
