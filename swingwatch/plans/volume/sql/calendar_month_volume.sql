-- uses: eligible_claims
WITH monthly AS (
    SELECT client, product, date_trunc('month', day) AS month,
           sum(count_or_zero)::BIGINT AS claims, sum(amount_or_zero) AS charges
    FROM eligible_claims
    WHERE day BETWEEN '2023-01-01' AND '2024-05-31'
    GROUP BY ALL
), grid AS (
    SELECT client, product,
           unnest(generate_series(min(month), DATE '2024-05-01', INTERVAL 1 MONTH)) AS month
    FROM monthly
    GROUP BY client, product
)
SELECT grid.client, grid.product, strftime(grid.month, '%Y%m')::INT AS month_id,
       monthly.month IS NOT NULL AS observed,
       coalesce(claims, 0) AS claims,
       coalesce(charges, 0) AS charges,
       lag(coalesce(charges, 0), 1) OVER months AS charges_prev,
       lag(coalesce(charges, 0), 12) OVER months AS charges_year_ago
FROM grid
LEFT JOIN monthly ON monthly.month = grid.month
    AND monthly.client IS NOT DISTINCT FROM grid.client
    AND monthly.product IS NOT DISTINCT FROM grid.product
WINDOW months AS (PARTITION BY grid.client, grid.product ORDER BY grid.month)
