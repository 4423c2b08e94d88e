-- uses: landed
SELECT series_id, object_key, dataset, season, circuit_id, strlen(content) AS size_bytes, modified_at FROM landed
