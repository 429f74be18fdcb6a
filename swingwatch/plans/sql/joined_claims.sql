-- The fact joined to all ten dimensions.
SELECT fact.*,
       clientparentnameshort AS client,
       product,
       CASE product WHEN 'Dental' THEN 'Dental' WHEN 'Workers Comp' THEN 'WC'
            ELSE 'Group Health' END AS product_group,
       segment,
       claimeligible AS eligibility,
       dateday AS day, dateweekid AS week_id, datemonthid AS month_id,
       discountmethod, servicetypecategory, network, claimtype, claimstatus
FROM fact_claim AS fact
JOIN dim_date ON dimdatekey = dimdatereceivedkey
NATURAL JOIN dim_claim_eligible
NATURAL JOIN dim_claim_status
NATURAL JOIN dim_claim_type
NATURAL JOIN dim_client
NATURAL JOIN dim_discount_method
NATURAL JOIN dim_network
NATURAL JOIN dim_product
NATURAL JOIN dim_provider
NATURAL JOIN dim_service_type_category
-- The line of business of each product that has one.
LEFT JOIN (VALUES ('Group Health', 'Medical'),
                  ('Claim Settlement (PPN)', 'Medical'),
                  ('Medicare Pricing Solutions', 'Medical'),
                  ('Dental', 'Dental'),
                  ('Workers Comp', 'WC')) AS segments(product, segment) USING (product)
