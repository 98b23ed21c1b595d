WITH usable AS ({{shared/usable_scores}}),
sides AS (
    SELECT a.model AS model_a, b.model AS model_b, encounter_id, label,
        unnest(['a', 'b']) AS side, unnest([a.score, b.score]) AS score
    FROM usable a JOIN usable b USING (encounter_id, label)
    WHERE a.model < b.model
),
ranked AS (
    SELECT *,
        ({{shared/mid_rank}} - (rank() OVER in_class + count(*) OVER in_class) / 2)
            / nullif(count(*) OVER (PARTITION BY model_a, model_b, side)
                - count(*) OVER (PARTITION BY model_a, model_b, side, label), 0) AS others_below
    FROM sides
    WINDOW by_score AS (PARTITION BY model_a, model_b, side ORDER BY score),
        in_class AS (PARTITION BY model_a, model_b, side, label ORDER BY score)
),
placed AS (
    SELECT model_a, model_b, label,
        max(others_below) FILTER (side = 'a') AS a, max(others_below) FILTER (side = 'b') AS b
    FROM ranked GROUP BY model_a, model_b, encounter_id, label
)
SELECT model_a, model_b,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / n_positive
        + var_samp(a - b) FILTER (label = 0) / n_negative) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS is_significant
FROM placed GROUP BY model_a, model_b
