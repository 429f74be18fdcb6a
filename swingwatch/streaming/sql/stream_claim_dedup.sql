SELECT DISTINCT claimkey, loadedat, dimdatereceivedkey, dimclientkey, dimproductkey,
       claimcount, cmallowed
FROM fact_claim
