-- uses: merged_marine_hours
SELECT spot_id, observation_time, response_id, COLUMNS('^(swell_)?wave_(height|direction|period)$'),
    sea_surface_temperature, ingested_at
FROM merged_marine_hours
