-- uses: tyre_rows
SELECT * EXCLUDE (row_idx), record_index < 10 AS in_preview FROM tyre_rows
