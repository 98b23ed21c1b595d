WITH sweep AS (
    SELECT *, {{shared/trade_off}}
    FROM (
        SELECT model, fold IS NULL AS held_out, threshold, count(*) AS n, {{shared/flag_counts}}
        FROM ({{shared/scores_by_step}})
        GROUP BY model, held_out, threshold)
),
chosen AS (
    SELECT model, threshold, f1 AS validation_f1 FROM sweep WHERE NOT held_out
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1
)
SELECT model, threshold, validation_f1, coalesce(n, 0) AS n_held_out,
    coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1
FROM chosen LEFT JOIN (SELECT * FROM sweep WHERE held_out) USING (model, threshold)
