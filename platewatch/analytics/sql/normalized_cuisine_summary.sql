WITH labelled_visits AS (
    SELECT canonical AS cuisine_description, score, critical_violation_count
    FROM ${enriched_visits} JOIN ${cuisine_spelling_variants} USING (cuisine_description)
)
SELECT * FROM ${worst_cuisines}
