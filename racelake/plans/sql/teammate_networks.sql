-- uses: reachable, teammate_links
SELECT driver_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
    (SELECT count(*) FROM teammate_links l WHERE l.driver_id = n.driver_id) AS teammates
FROM (SELECT driver_id, min(origin) AS network_id FROM reachable GROUP BY ALL) n
