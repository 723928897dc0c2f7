-- uses: accepted_daylight_responses
SELECT * EXCLUDE (id, response_id)
FROM (
    SELECT spot_id, (entry ->> 'date')::DATE AS observation_date, doc ->> 'tzid' AS timezone,
        entry ->> 'utc_offset' AS utc_offset, (doc ->> 'lat')::DOUBLE AS latitude, (doc ->> 'lng')::DOUBLE AS longitude,
        utc[entry ->> 'sunrise'] AS sunrise, utc[entry ->> 'sunset'] AS sunset, utc[entry ->> 'dawn'] AS dawn,
        utc[entry ->> 'dusk'] AS dusk, utc[entry ->> 'first_light'] AS first_light,
        utc[entry ->> 'last_light'] AS last_light, utc[entry ->> 'civil_twilight_begin'] AS civil_twilight_begin,
        utc[entry ->> 'civil_twilight_end'] AS civil_twilight_end, (entry ->> 'day_length')::INT AS day_length_seconds,
        fetched_at AS ingested_at, response_id
    FROM (SELECT *, unnest(json_extract(doc, '$.days[*]')) AS entry FROM accepted_daylight_responses)
    UNION ALL BY NAME
    FROM daylight_days
)
QUALIFY row_number() OVER (
    PARTITION BY spot_id, observation_date
        ORDER BY id IS NULL DESC, ingested_at DESC, coalesce(id, response_id) DESC) = 1
