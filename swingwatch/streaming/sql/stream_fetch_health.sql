SELECT lower(regexp_extract_all(url, '://([^/?#]*)', 1)[1]) AS host,
       to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS fetches,
       count(*) FILTER (error IS NULL AND status_code = 200 AND content_type ILIKE '%html%')
           AS accepted,
       count(error) AS fetch_errors,
       fetches - accepted - fetch_errors AS bad_responses,
       (fetch_errors + bad_responses) / fetches AS failure_rate
FROM (SELECT DISTINCT * FROM responses)
GROUP BY host, hour_start
