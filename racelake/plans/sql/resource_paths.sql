-- uses: responses
SELECT dataset, series_id, season, CASE WHEN dataset <> 'calendar' THEN round END AS round,
    format('https://api.timing.example/{}/{}/{}', series_id, season, CASE dataset
        WHEN 'calendar' THEN 'races/'
        WHEN 'results' THEN round || '/results/'
        WHEN 'pit_stops' THEN round || '/pitstops/'
        ELSE round || '/laps/?limit=100&offset=0' END) AS url,
    format('bronze/{0}/{1}/{2}{0}.json', dataset, season, coalesce(min(circuit_id) || '/', '')) AS object_key
FROM responses
GROUP BY dataset, series_id, season, responses.round
