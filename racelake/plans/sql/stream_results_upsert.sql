-- uses: results
SELECT series_id, season, driver_id, count(*) AS starts, count(*) FILTER (position = 1) AS wins,
    coalesce(sum(points), 0)::DOUBLE AS points
FROM results
GROUP BY ALL
