-- uses: monthly_alerts
SELECT client, product, charges, charges_prev, charges_change FROM monthly_alerts
