-- uses: running_month_changes, product_segments
SELECT client, product, segment, claims, charges, claims_prev, charges_prev,
       claims_projected, charges_projected, claims_change, charges_change,
       coalesce(abs(charges_change) >= 0.25, false) AS flagged
FROM running_month_changes LEFT JOIN product_segments USING (product)
