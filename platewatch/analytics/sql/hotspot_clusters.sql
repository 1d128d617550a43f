WITH RECURSIVE near AS MATERIALIZED (
    SELECT camis, other FROM ${restaurant_distances} WHERE metres <= 200 AND avg_score >= 20 AND other_score >= 20
),
cores AS (SELECT camis FROM near GROUP BY camis HAVING count(*) >= 4),
reach AS (
    SELECT camis AS core, camis AS origin FROM cores
    UNION
    SELECT other, origin FROM reach JOIN near ON near.camis = core WHERE other IN (FROM cores) AND origin < other
),
labelled AS (
    SELECT camis, min(origin) AS cluster_id FROM near LEFT JOIN reach ON core = other GROUP BY camis
)
SELECT camis,
       CASE WHEN camis IN (FROM cores) THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM labelled
