-- uses: window_claims
SELECT depth::INT AS depth,
       if(depth >= 1, month_id, NULL) AS month_id,
       if(depth >= 2, product_group, NULL) AS product_group,
       if(depth >= 3, product, NULL) AS product,
       if(depth >= 4, client, NULL) AS client,
       count(*) AS fact_rows,
       sum(count_or_zero)::BIGINT AS claims,
       sum(amount_or_zero) AS charges
FROM (SELECT *, unnest(range(5)) AS depth FROM window_claims)
GROUP BY 1, 2, 3, 4, 5
