WITH cells AS (
    SELECT label, unnest(['age_numeric', 'time_in_hospital']) AS feature, unnest([10, 14]) AS k,
        CAST(unnest([age_numeric, time_in_hospital]) AS DOUBLE) AS x
    FROM ({{shared/cohort}})
),
ranges AS (
    SELECT feature, label, k,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells WHERE x IS NOT NULL GROUP BY feature, label, k
),
bins AS (SELECT *, CAST(unnest(range(1, k + 1)) AS INTEGER) AS bin_no FROM ranges)
SELECT feature, label, bin_no,
    lo + (bin_no - 1) * (hi - lo) / k AS bin_lo, lo + bin_no * (hi - lo) / k AS bin_hi,
    count(*) FILTER ((x - lo) * k >= (bin_no - 1) * (hi - lo)
        AND ((x - lo) * k < bin_no * (hi - lo) OR bin_no = k)) AS n
FROM bins JOIN cells USING (feature, label, k)
GROUP BY feature, label, k, lo, hi, bin_no
