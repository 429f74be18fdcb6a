WITH listed AS (
    SELECT 'dim_claim_eligible' AS dimension, list(#1) AS keys FROM dim_claim_eligible
    UNION ALL SELECT 'dim_claim_status', list(#1) FROM dim_claim_status
    UNION ALL SELECT 'dim_claim_type', list(#1) FROM dim_claim_type
    UNION ALL SELECT 'dim_client', list(#1) FROM dim_client
    UNION ALL SELECT 'dim_date', list(#1) FROM dim_date
    UNION ALL SELECT 'dim_discount_method', list(#1) FROM dim_discount_method
    UNION ALL SELECT 'dim_network', list(#1) FROM dim_network
    UNION ALL SELECT 'dim_product', list(#1) FROM dim_product
    UNION ALL SELECT 'dim_provider', list(#1) FROM dim_provider
    UNION ALL SELECT 'dim_service_type_category', list(#1) FROM dim_service_type_category
), members AS (
    SELECT dimension, key, count(*) AS copies
    FROM (SELECT dimension, unnest(keys) AS key FROM listed)
    GROUP BY ALL
), facts AS (
    SELECT dimension, key, cmallowed, copies
    FROM fact_claim UNPIVOT INCLUDE NULLS (key FOR dimension IN (
        dimclaimeligiblekey AS dim_claim_eligible,
        dimclaimstatuskey AS dim_claim_status,
        dimclaimtypekey AS dim_claim_type,
        dimclientkey AS dim_client,
        dimdatereceivedkey AS dim_date,
        dimdiscountmethodkey AS dim_discount_method,
        dimnetworkkey AS dim_network,
        dimproductkey AS dim_product,
        dimproviderkey AS dim_provider,
        dimservicetypecategorykey AS dim_service_type_category
    )) LEFT JOIN members USING (dimension, key)
)
SELECT dimension,
       coalesce(len(keys), 0) AS dim_rows,
       (SELECT count(*) FROM members WHERE dimension = listed.dimension AND copies > 1)
           AS repeated_keys,
       (SELECT count(*) FROM members ANTI JOIN facts USING (dimension, key)
        WHERE dimension = listed.dimension) AS unused_keys,
       coalesce(null_keys, 0) AS null_key_facts,
       coalesce(orphans, 0) AS orphan_facts,
       coalesce(multiplied, 0) AS multiplied_facts,
       coalesce(lost, 0) AS lost_charges
FROM listed
LEFT JOIN (
    SELECT dimension,
           count(*) - count(key) AS null_keys,
           count(key) - count(copies) AS orphans,
           count(*) FILTER (copies > 1) AS multiplied,
           sum(cmallowed) FILTER (copies IS NULL) AS lost
    FROM facts
    GROUP BY dimension
) USING (dimension)
