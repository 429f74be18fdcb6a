-- uses: client_days
WITH splits AS (
    SELECT client, day + 1 AS shift_day,
           count(*) OVER so_far AS n1, 537 - n1 AS n2,
           sum(claims) OVER so_far AS before, sum(claims) OVER whole - before AS after
    FROM client_days
    WINDOW whole AS (PARTITION BY client), so_far AS (PARTITION BY client ORDER BY day)
    QUALIFY sum(fact_rows) OVER whole > 0
)
SELECT client, shift_day, before / n1 AS mean_before, after / n2 AS mean_after
FROM splits
WHERE n1 >= 28 AND n2 >= 28
-- Twelve decimal places tell any two different fractions with these denominators apart.
QUALIFY row_number() OVER (
    PARTITION BY client
    ORDER BY (after * n1 - before * n2) * (after * n1 - before * n2) * 1000000000000 // (n1 * n2)
                 DESC,
             shift_day
) = 1
