SELECT DISTINCT response_id, url, content_type, fetched_at
FROM responses
WHERE error IS NULL AND status_code = 200 AND content_type ILIKE '%html%'
