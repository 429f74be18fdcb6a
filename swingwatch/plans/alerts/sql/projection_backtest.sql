-- uses: eligible_claims
-- Both amounts are in cents and times the cutoff day, which cancels out in the ratios.
WITH cases AS (
    SELECT product_group, cutoff_day, (100 * sum(amount_or_zero))::HUGEINT * cutoff_day AS actual,
           (100 * sum(if(day(day) <= cutoff_day, amount_or_zero, 0)))::HUGEINT
               * day(last_day(day)) AS projected
    FROM (SELECT *, unnest(range(1, 29))::INT AS cutoff_day FROM eligible_claims)
    WHERE day BETWEEN '2023-01-01' AND '2024-05-31'
    GROUP BY client, product, product_group, last_day(day), cutoff_day
)
SELECT product_group, cutoff_day, count(*) AS cases,
       sum(abs(projected - actual)) / nullif(sum(abs(actual)), 0) AS abs_error,
       sum(projected - actual) / nullif(sum(abs(actual)), 0) AS bias
FROM cases
GROUP BY ALL
