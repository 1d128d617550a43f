SELECT row_number() OVER (ORDER BY mean DESC, camis)::INT AS position, camis, dba, boro, cuisine_description,
       round_even(mean * 100, 0) / 100 AS avg_score, inspection_count, max_score
FROM ${rankable_restaurants}
QUALIFY position <= 20
