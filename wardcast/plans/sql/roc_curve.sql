WITH points AS (
    SELECT DISTINCT model, score AS threshold,
        count(*) FILTER (label = 0) OVER from_top AS fp, count(*) FILTER (label = 1) OVER from_top AS tp
    FROM ({{shared/usable_scores}})
    WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
),
kept AS (
    SELECT * FROM points
    WINDOW curve AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY coalesce(2 * fp <> lag(fp) OVER curve + lead(fp) OVER curve
        OR 2 * tp <> lag(tp) OVER curve + lead(tp) OVER curve, true)
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM points
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
    threshold, fp, tp,
    fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
    tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
FROM kept
