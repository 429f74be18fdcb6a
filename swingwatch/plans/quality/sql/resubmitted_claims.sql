-- uses: current_claims
SELECT claimkey, lag(claimkey) OVER bill AS previous_claimkey, dimclientkey, dateday AS day,
       (dateday - lag(dateday) OVER bill)::INT AS gap_days, cmallowed
FROM current_claims JOIN dim_date ON dimdatekey = dimdatereceivedkey
WHERE cmallowed > 0 AND dateday IS NOT NULL
    AND list_count([dimclientkey, dimproviderkey, dimproductkey, dimservicetypecategorykey]) = 4
WINDOW bill AS (
    PARTITION BY dimclientkey, dimproviderkey, dimproductkey, dimservicetypecategorykey, cmallowed
    ORDER BY dateday, claimkey
)
QUALIFY gap_days <= 7
