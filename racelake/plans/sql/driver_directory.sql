-- uses: results
SELECT driver_id, first(family_name ORDER BY uses DESC, family_name) AS family_name,
    count(DISTINCT family_name) AS spellings, count(DISTINCT series_id) AS series, count(*) AS starts,
    count(*) FILTER (position = 1) AS wins, coalesce(sum(points), 0)::DOUBLE AS points,
    min(season) AS first_season, max(season) AS last_season
FROM (SELECT *, count(family_name) OVER (PARTITION BY driver_id, family_name) AS uses FROM results)
GROUP BY driver_id
