-- The restaurants with a name, a cuisine and at least three scored visits.
SELECT camis, dba, boro, cuisine_description, avg(score::DOUBLE) AS mean, sum(score::DOUBLE) AS score_total,
       count(*) AS inspection_count, max(score) AS max_score
FROM ${enriched_visits}
WHERE score IS NOT NULL AND dba IS NOT NULL AND cuisine_description IS NOT NULL
GROUP BY camis, dba, boro, cuisine_description
HAVING count(*) >= 3
