-- uses: eligible_claims
SELECT product_group, dimproviderkey, count(*) AS provider_rows,
       (sum(provider_rows) OVER (PARTITION BY product_group))::BIGINT AS group_rows
FROM eligible_claims
GROUP BY product_group, dimproviderkey
QUALIFY provider_rows * 200 >= group_rows
