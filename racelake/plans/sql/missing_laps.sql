-- uses: lengths, fragments, current_pages
SELECT series_id, season, round, unnest(range(1, total_laps + 1))::INT AS lap FROM lengths
EXCEPT
SELECT series_id, season, round, lap FROM fragments SEMI JOIN current_pages USING (dataset, response_id)
