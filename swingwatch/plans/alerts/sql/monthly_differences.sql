-- uses: monthly_volume
SELECT * FROM monthly_volume
