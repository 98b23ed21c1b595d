SELECT label, count(*) AS n, q1, median, q3,
    least(min(number_inpatient) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_lo,
    greatest(max(number_inpatient) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_hi,
    count(side) AS n_outliers
FROM ({{shared/inpatient_fences}})
GROUP BY label, q1, median, q3
