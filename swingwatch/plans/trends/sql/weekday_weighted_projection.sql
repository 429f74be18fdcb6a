-- uses: eligible_claims
WITH weights AS (
    SELECT product_group, isodow(day) AS weekday, count(*) AS weight
    FROM eligible_claims
    WHERE day BETWEEN '2024-03-09' AND '2024-05-31'
    GROUP BY ALL
), factors AS (
    SELECT product_group, sum(weight) / sum(weight) FILTER (day(date) <= 20) AS weighted
    FROM generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) AS june(date)
    JOIN weights ON weekday = isodow(date)
    GROUP BY ALL
)
SELECT client, product, product_group, sum(cmallowed) AS charges,
       coalesce(weighted, 1.5) AS factor, charges::DOUBLE * factor AS charges_projected
FROM eligible_claims LEFT JOIN factors USING (product_group)
WHERE day BETWEEN '2024-06-01' AND '2024-06-20'
GROUP BY client, product, product_group, weighted
