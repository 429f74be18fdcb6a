-- uses: weekly_series
SELECT * FROM weekly_series
