-- uses: eligible_claims
-- The exact numbers that approx_active_providers estimates.
SELECT client, month_id, count(DISTINCT dimproviderkey) AS providers
FROM eligible_claims
WHERE month_id IS NOT NULL
GROUP BY GROUPING SETS ((client, month_id), (client))
