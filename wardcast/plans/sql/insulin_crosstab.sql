SELECT insulin, count(*) FILTER (label = 0) AS n_not_readmitted,
    count(*) FILTER (label = 1) AS n_readmitted
FROM ({{shared/cohort}})
WHERE insulin IS NOT NULL
GROUP BY insulin
