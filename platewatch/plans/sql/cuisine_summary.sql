WITH labelled_visits AS (SELECT * FROM ${enriched_visits})
SELECT * FROM ${worst_cuisines}
