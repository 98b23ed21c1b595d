SELECT encounter_id, label,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    if(label = 0, 1, sum(1 - label) OVER () / sum(label) OVER ()) AS positive_weight
FROM ({{shared/cohort}})
