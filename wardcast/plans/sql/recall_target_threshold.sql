WITH candidates AS (
    SELECT model, score AS threshold, count(*) OVER from_top AS n_flagged,
        count(*) FILTER (label = 1) OVER from_top AS caught,
        count(*) FILTER (label = 1) OVER (PARTITION BY model) AS n_positive
    FROM ({{shared/usable_scores}})
    WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, n_positive, threshold, n_flagged, caught / n_flagged AS "precision",
    caught / n_positive AS recall
FROM candidates
WHERE n_positive > 0 AND 10 * caught >= 7 * n_positive
QUALIFY row_number() OVER (PARTITION BY model ORDER BY threshold DESC) = 1
