-- uses: window_claims, monthly_alerts, previous_months
WITH providers AS (
    SELECT claim.client, claim.product, dimproviderkey,
           sum(if(claim.month_id = 202406, amount_or_zero, 0)) AS charges,
           sum(if(claim.month_id = 202406, 0, amount_or_zero)) AS charges_prev
    FROM window_claims AS claim
    JOIN previous_months AS pair ON pair.month_id = 202406
        AND pair.client IS NOT DISTINCT FROM claim.client
        AND pair.product IS NOT DISTINCT FROM claim.product
    SEMI JOIN monthly_alerts AS alert ON alert.client IS NOT DISTINCT FROM claim.client
        AND alert.product IS NOT DISTINCT FROM claim.product
    WHERE claim.month_id = 202406 OR claim.month_id IS NOT DISTINCT FROM pair.month_id_prev
    GROUP BY ALL
)
SELECT client, product,
       row_number() OVER (pair ORDER BY abs(1.5 * charges - charges_prev) DESC, dimproviderkey)::INT
           AS place,
       dimproviderkey, charges, charges_prev,
       (1.5 * charges - charges_prev)::DECIMAL(30, 3) AS contribution,
       count(*) OVER pair AS provider_count
FROM providers
WINDOW pair AS (PARTITION BY client, product)
QUALIFY place <= 3
