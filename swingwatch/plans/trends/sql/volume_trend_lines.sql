-- uses: window_claims
WITH points AS (
    SELECT client, product, x, sum(amount)::DOUBLE AS y, count(claimkey) > 0 AS is_active
    FROM (
        SELECT client, product, day - DATE '2024-02-21' AS x, amount_or_zero AS amount, claimkey
        FROM window_claims
        UNION ALL
        SELECT client, product, unnest(range(121)), 0, NULL
        FROM (SELECT DISTINCT client, product FROM window_claims)
    )
    GROUP BY ALL
)
SELECT client, product, count_if(is_active)::INT AS active_days,
       regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM points
GROUP BY client, product
