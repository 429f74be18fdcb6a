-- uses: monthly_changes
SELECT * FROM monthly_changes WHERE month_id = 202406
