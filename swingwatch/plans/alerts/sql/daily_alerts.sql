-- uses: daily_volume, product_segments
SELECT daily_volume.*,
       claims::DOUBLE * 1.5 AS claims_projected,
       charges::DOUBLE * 1.5 AS charges_projected,
       nullif(claims_projected / claims_prev::DOUBLE - 1, 'NaN') AS claims_change,
       nullif(charges_projected / charges_prev::DOUBLE - 1, 'NaN') AS charges_change,
       segment
FROM daily_volume LEFT JOIN product_segments USING (product)
WHERE abs(charges_change) >= 0.25
