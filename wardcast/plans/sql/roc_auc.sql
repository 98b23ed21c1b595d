SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    {{shared/auc}} AS auc
FROM (
    SELECT *, {{shared/mid_rank}} AS mid_rank
    FROM ({{shared/usable_scores}})
    WINDOW by_score AS (PARTITION BY model ORDER BY score))
GROUP BY model
