-- uses: window_claims, monthly_alerts
SELECT stage_no, stage, count(claimkey) AS fact_rows,
       coalesce(sum(claimcount), 0)::BIGINT AS claims, coalesce(sum(cmallowed), 0) AS charges
FROM (VALUES (1, 'raw'), (2, 'joined'), (3, 'eligible'), (4, 'window'), (5, 'running_month'),
             (6, 'flagged')) AS stages(stage_no, stage)
LEFT JOIN (
    SELECT 1 AS stage_no, claimkey, claimcount, cmallowed FROM fact_claim
    UNION ALL SELECT 2, claimkey, claimcount, cmallowed FROM joined_claims
    UNION ALL SELECT 3, claimkey, claimcount, cmallowed FROM eligible_claims
    UNION ALL SELECT 4, claimkey, claimcount, cmallowed FROM window_claims
    UNION ALL SELECT 5, claimkey, claimcount, cmallowed FROM window_claims WHERE month_id = 202406
    UNION ALL
    SELECT 6, claimkey, claimcount, cmallowed
    FROM window_claims AS claim
    SEMI JOIN monthly_alerts AS alert ON alert.month_id = claim.month_id
        AND alert.client IS NOT DISTINCT FROM claim.client
        AND alert.product IS NOT DISTINCT FROM claim.product
) USING (stage_no)
GROUP BY stage_no, stage
