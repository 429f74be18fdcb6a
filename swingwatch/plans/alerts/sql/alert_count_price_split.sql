-- uses: monthly_alerts
SELECT client, product,
       charges_projected - charges_prev::DOUBLE AS swing,
       charges::DOUBLE / nullif(claims, 0) AS price,
       charges_prev::DOUBLE / nullif(claims_prev, 0) AS price_prev,
       if(price IS NULL, NULL, (claims_projected - claims_prev) * price_prev) AS count_effect,
       (price - price_prev) * claims_projected AS price_effect
FROM monthly_alerts
