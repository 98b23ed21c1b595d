(rank() OVER by_score + count(*) OVER by_score) / 2
