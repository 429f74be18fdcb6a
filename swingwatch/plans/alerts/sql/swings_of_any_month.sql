-- uses: monthly_changes
SELECT * FROM monthly_changes WHERE abs(charges_change) >= 0.25
