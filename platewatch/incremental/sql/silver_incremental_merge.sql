WITH offered AS (
    SELECT {'origin': 'base', 'source_seq': row_seq} AS source, * EXCLUDE (row_seq) FROM ${cleaned_citations}
    UNION ALL
    SELECT {'origin': 'update', 'source_seq': update_seq}, * EXCLUDE (update_seq, batch_date, received_at)
    FROM ${cleaned_updates}
)
SELECT unnest(source), * EXCLUDE (source)
FROM (SELECT min(source) AS source, * EXCLUDE (source) FROM offered GROUP BY ALL)
