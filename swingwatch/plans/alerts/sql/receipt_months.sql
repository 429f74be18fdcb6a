-- uses: joined_claims
SELECT month_id, strftime(day, '%Y%m')::INT AS calendar_month_id, count(*) AS fact_rows
FROM joined_claims
GROUP BY ALL
