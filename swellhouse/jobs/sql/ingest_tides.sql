-- uses: accepted_tide_responses
SELECT * EXCLUDE (id, response_id)
FROM (
    SELECT tide_station_id, unnest(samples, recursive := true), doc ->> 'datum' AS datum, doc ->> 'units' AS units,
        fetched_at AS ingested_at, response_id
    FROM accepted_tide_responses
    UNION ALL BY NAME
    FROM tide_levels
)
QUALIFY row_number() OVER (PARTITION BY tide_station_id, observation_time
    ORDER BY id IS NULL DESC, ingested_at DESC, coalesce(id, response_id) DESC) = 1
