-- DuckDB changes case one character at a time, so the sharp s is spelled out first.
WITH branches AS (
    SELECT regexp_replace(upper(replace(dba, 'ß', 'ss')), '[\p{Z}\t-\r\x{85}]+', ' ', 'g') AS chain_name, camis,
           count(*) AS visits, sum(score::DOUBLE) AS score_total, avg(score::DOUBLE) AS mean
    FROM ${enriched_visits}
    WHERE score IS NOT NULL AND dba IS NOT NULL
    GROUP BY chain_name, camis
)
SELECT chain_name, count(*) AS restaurants, sum(visits)::BIGINT AS total_inspections,
       sum(score_total) / sum(visits) AS avg_score, first(camis ORDER BY mean DESC, camis) AS worst_camis,
       max(mean) AS worst_avg_score
FROM branches
GROUP BY chain_name
HAVING count(*) >= 5
