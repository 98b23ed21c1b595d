WITH visits AS (
    SELECT label, number_inpatient FROM ({{shared/cohort}}) WHERE number_inpatient IS NOT NULL
),
quartiles AS (
    SELECT label, quantile_cont(number_inpatient, 0.25) AS q1,
        quantile_cont(number_inpatient, 0.5) AS median, quantile_cont(number_inpatient, 0.75) AS q3
    FROM visits GROUP BY label
)
SELECT *, CASE WHEN number_inpatient < q1 - 1.5 * (q3 - q1) THEN 'low'
    WHEN number_inpatient > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM visits JOIN quartiles USING (label)
