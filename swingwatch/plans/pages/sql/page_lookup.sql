SELECT url, response_id,
       CASE WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN status_code = 200 AND content_type ILIKE '%html%' THEN 'ok'
            ELSE 'bad_response' END AS outcome,
       if(outcome = 'ok', body, NULL) AS body,
       count(DISTINCT response_id) OVER (PARTITION BY url) AS fetches
FROM responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
