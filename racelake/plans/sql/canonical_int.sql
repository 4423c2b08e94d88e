-- uses: fragments, current_pages
SELECT number, lap, count(*) AS fragments
FROM fragments SEMI JOIN current_pages USING (dataset, response_id)
GROUP BY ALL
