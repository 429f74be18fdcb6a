SELECT fact_claim.*
FROM fact_claim
NATURAL JOIN dim_claim_status
NATURAL JOIN dim_claim_type
NATURAL JOIN dim_discount_method
NATURAL JOIN dim_network
NATURAL JOIN dim_provider
NATURAL JOIN dim_service_type_category
