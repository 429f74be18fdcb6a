-- uses: eligible_claims
WITH known AS (
    SELECT *, (loadedat AT TIME ZONE 'UTC')::DATE - day AS lag
    FROM eligible_claims WHERE loadedat < TIMESTAMPTZ '2024-06-21 00:00:00+00'
), days AS (
    SELECT client, product, month_id, day,
           sum(count_or_zero) AS claims, sum(amount_or_zero) AS charges
    FROM known WHERE day BETWEEN '2024-02-21' AND '2024-06-20' GROUP BY ALL
), shares AS (
    SELECT recent.day, avg((lag <= DATE '2024-06-20' - recent.day)::INT) AS share
    FROM (SELECT DISTINCT day FROM days) AS recent, known
    WHERE known.day < '2024-02-21' GROUP BY ALL HAVING share > 0
)
SELECT client, product, month_id,
       sum(claims)::BIGINT AS claims, sum(charges)::DECIMAL(28, 2) AS charges,
       sum(claims / coalesce(share, 1)) AS claims_expected,
       sum(charges / coalesce(share, 1)) AS charges_expected
FROM days LEFT JOIN shares USING (day)
GROUP BY client, product, month_id
