-- One row per accepted response and time, with `v`, a map of the values at that position.
-- uses: accepted_hourly_responses
WITH cells AS (
    SELECT response_id, entry.key AS name, unnest(entry.value) AS value, unnest(range(len(entry.value))) AS step
    FROM (SELECT response_id, unnest(map_entries(series)) AS entry FROM accepted_hourly_responses)
)
FROM (
    SELECT response_id, feed, run_date, spot_id, latitude, longitude, elevation, fetched_at AS ingested_at,
        unnest(instants) AS observation_time, unnest(range(len(instants))) AS step
    FROM accepted_hourly_responses
)
LEFT JOIN (SELECT response_id, step, map_from_entries(list((name, value))) AS v FROM cells GROUP BY ALL)
    USING (response_id, step)
