SELECT label, number_inpatient, side, count(*) AS n
FROM ({{shared/inpatient_fences}})
WHERE side IS NOT NULL
GROUP BY ALL
