-- uses: result_rows, current_pages
SELECT * FROM result_rows
SEMI JOIN current_pages USING (dataset, response_id)
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, driver_id ORDER BY page_offset DESC, slot DESC
) = 1
