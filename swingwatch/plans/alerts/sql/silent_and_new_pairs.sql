-- uses: window_claims
SELECT client, product,
       CASE WHEN max(last) < '2024-06-01' THEN 'silent'
            WHEN min(first) >= '2024-06-01' THEN 'new' END AS kind,
       min(first) AS first_day, max(last) AS last_day,
       (DATE '2024-06-20' - max(last))::INT AS idle_days,
       arg_max(month_claims, last)::BIGINT AS claims, arg_max(month_charges, last) AS charges
FROM (
    SELECT client, product, min(day) AS first, max(day) AS last,
           sum(count_or_zero) AS month_claims, sum(amount_or_zero) AS month_charges
    FROM window_claims
    GROUP BY client, product, month(day)
)
GROUP BY client, product
HAVING kind IS NOT NULL
