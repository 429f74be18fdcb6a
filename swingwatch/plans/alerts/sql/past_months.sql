-- uses: eligible_claims
-- Each pair's complete months with claims by the 20th, and the calendar month before each.
SELECT client, product, strftime(month, '%Y%m')::INT AS month_id, actual,
       early::DOUBLE * (day(last_day(month)) / 20) AS run_rate,
       sum(actual) OVER (
           PARTITION BY client, product ORDER BY month
           RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
       )::DOUBLE AS previous,
       abs(actual::DOUBLE / previous - 1) >= 0.25 AS swung
FROM (
    SELECT client, product, date_trunc('month', day) AS month, sum(amount_or_zero) AS actual,
           sum(amount_or_zero) FILTER (day(day) <= 20) AS early
    FROM eligible_claims
    WHERE day BETWEEN '2023-01-01' AND '2024-05-31'
    GROUP BY ALL
)
QUALIFY early IS NOT NULL
