SELECT camis, avg_score, count(*) - 1 AS neighbors, avg(other_score) FILTER (other <> camis) AS neighbor_avg_score
FROM ${restaurant_distances}
WHERE metres <= 100
GROUP BY camis, avg_score
