-- uses: running_month_changes, product_segments
SELECT * FROM running_month_changes LEFT JOIN product_segments USING (product)
WHERE abs(charges_change) >= 0.25
