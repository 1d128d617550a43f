SELECT boro, cuisine_description, row_number() OVER (peers ORDER BY mean DESC, camis)::INT AS position, camis, dba,
       mean AS avg_score, inspection_count,
       sum(score_total) OVER peers / sum(inspection_count) OVER peers AS peer_avg_score
FROM ${rankable_restaurants}
WINDOW peers AS (PARTITION BY boro, cuisine_description)
QUALIFY position <= 3
