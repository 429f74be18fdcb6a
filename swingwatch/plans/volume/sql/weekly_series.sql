-- uses: weekly_volume
SELECT series, week_id, dense_rank() OVER (ORDER BY week_id)::INT AS point, value
FROM (
    SELECT 'claims' AS series, week_id, claims::DOUBLE AS value FROM weekly_volume
    UNION ALL
    SELECT 'charges', week_id, charges::DOUBLE FROM weekly_volume
)
