-- The scored visits, numbered within their restaurant.
SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date, inspection_type) AS visit_no,
       count(*) OVER (PARTITION BY camis) AS last_visit_no
FROM ${scored_visits}
