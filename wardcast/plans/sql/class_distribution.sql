SELECT label, count(encounter_id) AS n,
    count(encounter_id) / nullif(sum(count(encounter_id)) OVER (), 0) AS share
FROM (VALUES (0), (1)) classes(label) LEFT JOIN ({{shared/cohort}}) USING (label)
GROUP BY label
