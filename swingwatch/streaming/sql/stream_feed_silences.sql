SELECT dimclientkey, loadedat AS silent_since,
       lead(loadedat) OVER (PARTITION BY dimclientkey ORDER BY loadedat) AS resumed_at
FROM (SELECT DISTINCT dimclientkey, loadedat FROM fact_claim WHERE dimclientkey IS NOT NULL)
QUALIFY coalesce(resumed_at, max(loadedat) OVER ()) > silent_since + INTERVAL 168 HOURS
