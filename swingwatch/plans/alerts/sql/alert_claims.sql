-- uses: window_claims, monthly_alerts
-- The claims from which the audit sample of each alert is drawn.
SELECT DISTINCT client, product, claimkey
FROM window_claims AS claim
SEMI JOIN monthly_alerts AS alert ON alert.client IS NOT DISTINCT FROM claim.client
    AND alert.product IS NOT DISTINCT FROM claim.product
WHERE month_id = 202406
