WITH RECURSIVE items AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY camis, inspection_date, inspection_type) AS basket, violation_code AS code,
           count(*) OVER (PARTITION BY violation_code) AS code_baskets
    FROM ${cited_codes}
),
shares AS MATERIALIZED (
    SELECT *, max(basket) OVER () AS baskets, code_baskets / baskets AS code_support FROM items
),
subsets AS (
    SELECT basket, baskets, [code] AS codes, code_support AS by_chance FROM shares
    UNION ALL
    SELECT basket, s.baskets, list_append(codes, code), by_chance * code_support
    FROM subsets s JOIN shares USING (basket)
    WHERE code > codes[-1] AND len(codes) < 4
)
SELECT codes, len(codes)::INT AS code_count, count(*) AS visits, count(*) / baskets AS support,
       support / max(by_chance) AS lift
FROM subsets
WHERE len(codes) >= 2
GROUP BY codes, baskets
HAVING 200 * count(*) >= baskets
