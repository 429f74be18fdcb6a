-- uses: eligible_claims
SELECT month_id, (timezone('UTC', loadedat)::DATE - day)::INT AS lag_days,
       count(*) AS fact_rows,
       sum(amount_or_zero) AS charges,
       (sum(fact_rows) OVER so_far)::BIGINT AS cumulative_rows,
       sum(charges) OVER so_far AS cumulative_charges,
       cumulative_rows / sum(fact_rows) OVER (PARTITION BY month_id) AS completeness
FROM eligible_claims
WHERE day IS NOT NULL
GROUP BY month_id, lag_days
WINDOW so_far AS (PARTITION BY month_id ORDER BY lag_days)
