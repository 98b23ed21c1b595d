count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
count(*) FILTER (label = 0 AND score > 0.5) AS fp,
count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
count(*) FILTER (label = 1 AND score > 0.5) AS tp
