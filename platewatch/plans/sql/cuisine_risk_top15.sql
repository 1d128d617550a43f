SELECT row_number() OVER (ORDER BY avg_score, cuisine_description)::INT AS position, cuisine_description, avg_score
FROM ${cuisine_summary} s
WHERE s.position <= 15
