-- uses: results, teammate_links
SELECT driver_id, driver_id AS origin FROM results
UNION
SELECT l.mate, r.origin FROM reachable r JOIN teammate_links l USING (driver_id) WHERE r.origin < l.mate
