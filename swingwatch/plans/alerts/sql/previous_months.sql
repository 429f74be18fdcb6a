-- uses: monthly_volume
SELECT client, product, month_id, claims, charges,
       lag(month_id) OVER (PARTITION BY client, product ORDER BY month_id NULLS FIRST)
           AS month_id_prev,
       claims_prev, charges_prev
FROM monthly_volume
