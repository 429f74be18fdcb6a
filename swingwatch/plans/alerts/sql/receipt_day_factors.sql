-- uses: joined_claims
SELECT day, count(*) AS fact_rows, day(last_day(day)) / day(day) AS factor
FROM joined_claims
GROUP BY day
