-- uses: window_claims, running_month_changes
WITH known AS (
    SELECT client, product, sum(cmallowed) AS charges,
           nullif(sum(cmallowed)::DOUBLE * 1.5
                  / (lag(sum(cmallowed)) OVER months)::DOUBLE - 1, 'NaN') AS charges_change
    FROM window_claims
    WHERE loadedat < TIMESTAMPTZ '2024-06-21 00:00:00+00'
    GROUP BY client, product, month_id
    WINDOW months AS (PARTITION BY client, product ORDER BY month_id NULLS FIRST)
    QUALIFY month_id = 202406
)
SELECT final.client, final.product,
       CASE WHEN abs(known.charges_change) >= 0.25 AND abs(final.charges_change) >= 0.25
                THEN 'confirmed'
            WHEN abs(known.charges_change) >= 0.25 THEN 'withdrawn'
            WHEN abs(final.charges_change) >= 0.25 THEN 'missed' END AS verdict,
       known.charges AS known_charges, final.charges AS final_charges,
       known.charges_change AS known_change, final.charges_change AS final_change
FROM running_month_changes AS final
LEFT JOIN known ON known.client IS NOT DISTINCT FROM final.client
    AND known.product IS NOT DISTINCT FROM final.product
WHERE verdict IS NOT NULL
