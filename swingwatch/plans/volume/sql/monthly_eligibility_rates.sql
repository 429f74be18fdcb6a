-- uses: joined_claims
SELECT *, eligible_rows / fact_rows AS eligible_rate,
       lag(eligible_rows / fact_rows)
           OVER (PARTITION BY client, product ORDER BY month_id NULLS FIRST) AS rate_prev
FROM (
    SELECT client, product, month_id,
           count(*) AS fact_rows,
           count(*) FILTER (eligibility = 'Eligible') AS eligible_rows,
           coalesce(sum(cmallowed) FILTER (eligibility IS DISTINCT FROM 'Eligible'), 0)
               AS excluded_charges
    FROM joined_claims
    WHERE day BETWEEN '2024-02-21' AND '2024-06-20'
    GROUP BY ALL
)
