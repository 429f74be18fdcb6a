-- uses: eligible_claims
WITH labelled AS (
    SELECT product_group,
           unnest(['discountmethod', 'servicetypecategory', 'network', 'claimtype', 'claimstatus'])
               AS attribute,
           unnest([discountmethod, servicetypecategory, network, claimtype, claimstatus]) AS label,
           if(month(day) = 5, amount_or_zero, 0) AS in_may,
           if(month(day) = 6, amount_or_zero, 0) AS in_june
    FROM eligible_claims
    WHERE day BETWEEN '2024-05-01' AND '2024-06-20'
)
SELECT product_group, attribute, label, sum(in_may) AS charges_prev, sum(in_june) AS charges,
       sum(in_may)::DOUBLE / nullif(sum(sum(in_may)) OVER code_list, 0)::DOUBLE AS share_prev,
       sum(in_june)::DOUBLE / nullif(sum(sum(in_june)) OVER code_list, 0)::DOUBLE AS share
FROM labelled
GROUP BY product_group, attribute, label
WINDOW code_list AS (PARTITION BY product_group, attribute)
