-- uses: eligible_claims
SELECT client, product, day,
       (sum(sum(count_or_zero)) OVER one_week)::BIGINT AS claims_7d,
       sum(sum(amount_or_zero)) OVER one_week AS charges_7d,
       (sum(sum(count_or_zero)) OVER four_weeks)::BIGINT AS claims_28d,
       sum(sum(amount_or_zero)) OVER four_weeks AS charges_28d,
       (count(*) OVER four_weeks)::INT AS active_days_28d
FROM eligible_claims
WHERE day IS NOT NULL
GROUP BY client, product, day
WINDOW one_week AS (PARTITION BY client, product ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY client, product ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
