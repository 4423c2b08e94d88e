-- uses: timing_rows, current_pages
SELECT * FROM timing_rows
SEMI JOIN current_pages USING (dataset, response_id)
WHERE driver_id IS NOT NULL AND lap IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, season, round, driver_id, lap ORDER BY page_offset DESC, slot DESC, timing_slot DESC
) = 1
