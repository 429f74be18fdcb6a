SELECT claimkey, loadedat, claimcount, cmallowed, bad_keys
FROM (
    SELECT *, concat_ws(
        ',',
        if(dimclaimeligiblekey IN (SELECT #1 FROM dim_claim_eligible), NULL, 'dimclaimeligiblekey'),
        if(dimclaimstatuskey IN (SELECT #1 FROM dim_claim_status), NULL, 'dimclaimstatuskey'),
        if(dimclaimtypekey IN (SELECT #1 FROM dim_claim_type), NULL, 'dimclaimtypekey'),
        if(dimclientkey IN (SELECT #1 FROM dim_client), NULL, 'dimclientkey'),
        if(dimdatereceivedkey IN (SELECT #1 FROM dim_date), NULL, 'dimdatereceivedkey'),
        if(dimdiscountmethodkey IN (SELECT #1 FROM dim_discount_method),
           NULL, 'dimdiscountmethodkey'),
        if(dimnetworkkey IN (SELECT #1 FROM dim_network), NULL, 'dimnetworkkey'),
        if(dimproductkey IN (SELECT #1 FROM dim_product), NULL, 'dimproductkey'),
        if(dimproviderkey IN (SELECT #1 FROM dim_provider), NULL, 'dimproviderkey'),
        if(dimservicetypecategorykey IN (SELECT #1 FROM dim_service_type_category),
           NULL, 'dimservicetypecategorykey')
    ) AS bad_keys
    FROM fact_claim
)
WHERE bad_keys <> ''
