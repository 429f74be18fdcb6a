-- uses: joined_claims
SELECT product, product_group, count(*) AS fact_rows FROM joined_claims GROUP BY ALL
