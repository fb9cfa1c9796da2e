-- Request outcomes per polled location.
SELECT location, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS successes,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE (status IS NULL OR status <> 200) AND attempt = 3) AS gave_up,
       count(*) FILTER (WHERE status = 200 AND coalesce(try(json_valid(body)), false)
                        AND try(json_type(body)) = 'OBJECT'
                        AND try(json_extract_string(body, '$.current.time')) IS NOT NULL) AS usable
FROM current_responses
GROUP BY location
