-- uses: results
-- Numbers the races of each series in race order, across seasons.
SELECT *, row_number() OVER (
    PARTITION BY series_id
    ORDER BY season, TRY_CAST(regexp_extract(round, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) NULLS LAST, round
) AS race_no
FROM (SELECT DISTINCT series_id, season, round FROM results)
