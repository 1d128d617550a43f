WITH events AS MATERIALIZED (
    SELECT DISTINCT camis, inspection_date AS moment, action
    FROM ${cleaned_updates}
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND action IN ('Closed', 'Reopened')
)
SELECT c.camis, c.moment AS closed_at, min(r.moment) AS reopened_at,
       (min(r.moment)::DATE - c.moment::DATE)::INT AS days_closed
FROM events c
LEFT JOIN events r
    ON r.camis = c.camis AND r.action = 'Reopened' AND r.moment > c.moment AND r.moment <= c.moment + INTERVAL 720 HOUR
WHERE c.action = 'Closed'
GROUP BY c.camis, c.moment
