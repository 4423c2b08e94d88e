-- uses: responses
SELECT dataset, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS DISTINCT FROM 429 AND (http_status IS DISTINCT FROM 200 OR error IS NOT NULL))
        AS failed,
    count(*) FILTER (attempt > 1) AS retries, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM responses
GROUP BY ALL
