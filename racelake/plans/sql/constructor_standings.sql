-- uses: results
SELECT series_id, season, constructor_id, total::DOUBLE AS points, wins, podiums, one_twos,
    (rank() OVER (PARTITION BY series_id, season ORDER BY total DESC, wins DESC))::INT AS place,
    (max(total) OVER (PARTITION BY series_id, season) - total)::DOUBLE AS points_behind
FROM (
    SELECT series_id, season, constructor_id, coalesce(sum(points), 0) AS total,
        count(*) FILTER (position = 1) AS wins, count(*) FILTER (position BETWEEN 1 AND 3) AS podiums,
        count(DISTINCT round) FILTER (position = 1) + count(DISTINCT round) FILTER (position = 2)
            - count(DISTINCT round) FILTER (position IN (1, 2)) AS one_twos
    FROM results
    WHERE constructor_id IS NOT NULL
    GROUP BY ALL
)
