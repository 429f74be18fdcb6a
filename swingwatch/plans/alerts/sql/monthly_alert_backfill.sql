-- uses: eligible_claims
WITH seen AS (
    SELECT *, day + unnest(range(121))::INT AS run_date
    FROM (
        SELECT client, product, month_id, day, sum(cmallowed) AS amount
        FROM eligible_claims
        GROUP BY ALL
    )
), monthly AS (
    SELECT run_date, client, product, month_id, sum(amount) AS charges,
           lag(sum(amount)) OVER months AS charges_prev
    FROM seen
    WHERE run_date BETWEEN '2024-01-01' AND '2024-06-20'
    GROUP BY run_date, client, product, month_id
    WINDOW months AS (PARTITION BY run_date, client, product ORDER BY month_id NULLS FIRST)
)
SELECT run_date, client, product, charges, charges_prev,
       nullif(charges::DOUBLE * (day(last_day(run_date)) / day(run_date))
              / charges_prev::DOUBLE - 1, 'NaN') AS charges_change
FROM monthly
WHERE month_id = strftime(run_date, '%Y%m')::INT AND abs(charges_change) >= 0.25
