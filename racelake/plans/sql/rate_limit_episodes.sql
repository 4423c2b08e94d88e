-- uses: responses
WITH refused AS (
    SELECT * FROM responses WHERE http_status = 429
), moments AS (
    SELECT series_id, fetched_at,
        max(CASE WHEN opens THEN fetched_at END) OVER (PARTITION BY series_id ORDER BY fetched_at) AS started_at
    FROM (
        SELECT *, coalesce(
            fetched_at > lag(fetched_at) OVER (PARTITION BY series_id ORDER BY fetched_at) + INTERVAL 300 SECOND, true
        ) AS opens
        FROM (SELECT DISTINCT series_id, fetched_at FROM refused)
    )
), refused_requests AS (
    SELECT series_id, started_at, dataset, season, round, page_offset, count(*) AS n, max(fetched_at) AS last_at
    FROM refused JOIN moments USING (series_id, fetched_at)
    GROUP BY ALL
), recoveries AS (
    SELECT *, (
        SELECT min(s.fetched_at) FROM responses s
        WHERE s.http_status = 200 AND s.fetched_at > r.last_at AND s.dataset = r.dataset
            AND (s.series_id, s.season, s.round, s.page_offset) = (r.series_id, r.season, r.round, r.page_offset)
    ) AS answered_at
    FROM refused_requests r
)
SELECT series_id, started_at, max(last_at) AS ended_at, sum(n)::BIGINT AS responses, count(*) AS requests,
    count(*) - count(answered_at) AS unrecovered, CASE WHEN unrecovered = 0 THEN max(answered_at) END AS recovered_at
FROM recoveries
GROUP BY series_id, started_at
