-- uses: window_claims, current_claims
WITH clean AS (
    SELECT DISTINCT claimkey, parent AS client, product, month_id, amount_or_zero
    FROM window_claims
    SEMI JOIN current_claims USING (claimkey, loadedat)
    JOIN (SELECT dimclientkey, min(clientparentnameshort) AS parent FROM dim_client GROUP BY ALL)
        USING (dimclientkey)
)
SELECT client, product, month_id,
       count(*) FILTER (NOT is_clean) AS reported_rows,
       count(*) FILTER (is_clean) AS clean_rows,
       sum(if(is_clean, 0, amount_or_zero)) AS reported_charges,
       sum(if(is_clean, amount_or_zero, 0)) AS clean_charges,
       reported_charges - clean_charges AS excess_charges
FROM (
    SELECT client, product, month_id, amount_or_zero, false AS is_clean FROM window_claims
    UNION ALL
    SELECT client, product, month_id, amount_or_zero, true FROM clean
)
GROUP BY client, product, month_id
