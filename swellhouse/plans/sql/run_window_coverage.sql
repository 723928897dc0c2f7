-- uses: stage_weather, stage_marine, stage_daylight, stage_tide_levels
WITH loaded AS (
    SELECT spot_id, 'weather' AS feed, observation_time, ingested_at FROM stage_weather
    UNION ALL
    SELECT spot_id, 'marine', observation_time, ingested_at FROM stage_marine
    UNION ALL
    SELECT spot_id, 'daylight', observation_date, ingested_at FROM stage_daylight
    UNION ALL
    SELECT spot_id, 'tides', observation_time, stage_tide_levels.ingested_at
    FROM stage_tide_levels JOIN tide_stations USING (tide_station_id) WHERE is_active
)
SELECT spot_id, feed, if(feed = 'daylight', 8, 192)::BIGINT AS expected_slots,
    count(DISTINCT date_trunc('hour', observation_time)) AS present_slots,
    count(DISTINCT date_trunc('hour', observation_time)) FILTER (ingested_at >= '2025-03-30') AS fresh_slots,
    max(ingested_at) AS last_ingested_at
FROM (SELECT spot_id, unnest(['weather', 'marine', 'daylight', 'tides']) AS feed FROM surf_spots)
LEFT JOIN (FROM loaded WHERE observation_time::DATE BETWEEN '2025-03-30' AND '2025-04-06') USING (spot_id, feed)
GROUP BY spot_id, feed
