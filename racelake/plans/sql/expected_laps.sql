-- uses: lengths
SELECT series_id, season, round, unnest(range(1, total_laps + 1))::INT AS lap FROM lengths
