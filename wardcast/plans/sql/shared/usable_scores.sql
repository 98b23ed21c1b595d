SELECT * FROM risk_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
