WITH cells AS (
    SELECT 'fact_claim' AS table_name, list([UNPACK(COLUMNS(*)::VARCHAR)]) AS copied
    FROM fact_claim
    UNION ALL
    SELECT 'dim_date', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_date
    UNION ALL
    SELECT 'dim_client', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_client
    UNION ALL
    SELECT 'dim_claim_eligible', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_claim_eligible
    UNION ALL
    SELECT 'dim_discount_method', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_discount_method
    UNION ALL
    SELECT 'dim_provider', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_provider
    UNION ALL
    SELECT 'dim_service_type_category', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_service_type_category
    UNION ALL
    SELECT 'dim_network', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_network
    UNION ALL
    SELECT 'dim_product', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_product
    UNION ALL
    SELECT 'dim_claim_type', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_claim_type
    UNION ALL
    SELECT 'dim_claim_status', list([UNPACK(COLUMNS(*)::VARCHAR)])
    FROM dim_claim_status
)
SELECT table_name,
       count(one) AS row_count,
       count(DISTINCT one[1]) AS key_count,
       coalesce(sum(len(one) - list_count(one)), 0)::BIGINT AS null_cells,
       if(table_name = 'fact_claim', coalesce(sum(one[12]::BIGINT), 0), NULL)::BIGINT AS claims,
       if(table_name = 'fact_claim', coalesce(sum(one[13]::DECIMAL(18, 2)), 0), NULL) AS charges
FROM (SELECT table_name, unnest(coalesce(copied, [NULL])) AS one FROM cells)
GROUP BY table_name
