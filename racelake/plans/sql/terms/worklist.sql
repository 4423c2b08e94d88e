SELECT series_id, season::INT AS season, circuit_id, count(*) AS entries
FROM (
    SELECT *, unnest(range(2015, 2026)) AS season FROM (SELECT DISTINCT * FROM watchlist)
)
WHERE season BETWEEN coalesce(first_season, season) AND coalesce(last_season, season)
GROUP BY ALL
