WITH stays AS (
    SELECT DISTINCT * REPLACE ({{shared/nulled_categories}}), {{shared/age_numeric}} AS age_numeric
    FROM new_encounters
),
members AS (
    SELECT model, label, score, unnest(['race', 'gender', 'age_numeric']) AS attribute,
        unnest([coalesce(cell, '?') FOR cell IN [race, gender, CAST(age_numeric AS VARCHAR)]]) AS subgroup
    FROM ({{shared/usable_scores}}) LEFT JOIN stays USING (encounter_id)
),
ranked AS (
    SELECT *, {{shared/mid_rank}} AS mid_rank FROM members
    WINDOW by_score AS (PARTITION BY model, attribute, subgroup ORDER BY score)
),
counts AS (
    SELECT model, attribute, subgroup, count(*) AS n, {{shared/auc}} AS auc, {{shared/confusion_counts}}
    FROM ranked GROUP BY model, attribute, subgroup
)
SELECT model, attribute, subgroup, n, tp + fn AS n_positive, (tp + tn) / n AS accuracy, recall, f1, auc
FROM (SELECT *, {{shared/trade_off}} FROM counts)
