count(*) FILTER (label = 1 AND score >= threshold) AS tp,
count(*) FILTER (label = 0 AND score >= threshold) AS fp,
count(*) FILTER (label = 1 AND score < threshold) AS fn,
count(*) FILTER (label = 0 AND score < threshold) AS tn
