-- uses: monthly_volume
SELECT client, product, month_id, claims, charges FROM monthly_volume
