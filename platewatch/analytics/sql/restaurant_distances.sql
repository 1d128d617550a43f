-- The great-circle distance between any two located and scored restaurants that are near in latitude,
-- each restaurant with itself included.
WITH restaurants AS MATERIALIZED (SELECT * FROM ${dim_restaurant}),
texts AS (SELECT latitude AS text FROM restaurants UNION SELECT longitude FROM restaurants),
angles AS MATERIALIZED (SELECT text, try_cast(digits || 'e' || power::HUGEINT AS DOUBLE) AS degrees FROM ${numbers}),
located AS MATERIALIZED (
    SELECT camis, radians(a.degrees) AS lat, radians(o.degrees) AS lon, avg(score::DOUBLE) AS avg_score
    FROM restaurants
    JOIN angles a ON a.text = latitude
    JOIN angles o ON o.text = longitude
    JOIN ${scored_visits} USING (camis)
    WHERE abs(a.degrees) <= 90 AND abs(o.degrees) <= 180 AND (a.degrees <> 0 OR o.degrees <> 0)
    GROUP BY 1, 2, 3
)
SELECT a.camis, a.avg_score, b.camis AS other, b.avg_score AS other_score,
       2 * 6371000 * asin(sqrt(least(
           1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
       ))) AS metres
FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.00004 AND a.lat + 0.00004
