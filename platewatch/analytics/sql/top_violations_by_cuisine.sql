WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY cuisine_description) AS cuisine_visits, count(*) OVER () AS all_visits
    FROM ${enriched_visits}
    WHERE cuisine_description IS NOT NULL
),
counts AS (
    SELECT cuisine_description, violation_code, cuisine_visits, all_visits, count(*) AS cited_visits
    FROM visits JOIN ${cited_codes} USING (camis, inspection_date, inspection_type)
    GROUP BY ALL
)
SELECT cuisine_description,
       row_number() OVER (PARTITION BY cuisine_description ORDER BY cited_visits DESC, violation_code)::INT AS position,
       violation_code, cited_visits, cited_visits / cuisine_visits AS share,
       share / (sum(cited_visits) OVER (PARTITION BY violation_code) / all_visits) AS lift
FROM counts
QUALIFY position <= 5
