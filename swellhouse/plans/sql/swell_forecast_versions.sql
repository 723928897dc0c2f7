-- uses: issued_sea_forecasts
SELECT spot_id, observation_time, (row_number() OVER loads)::INT AS version_number, ingested_at AS known_from,
    lead(ingested_at) OVER loads AS known_to, swell_wave_height, swell_wave_period, swell_wave_direction
FROM (
    SELECT *, [swell_wave_height, swell_wave_period, swell_wave_direction] AS swell
    FROM issued_sea_forecasts
    QUALIFY swell IS DISTINCT FROM lag(swell) OVER (PARTITION BY spot_id, observation_time ORDER BY ingested_at)
)
WINDOW loads AS (PARTITION BY spot_id, observation_time ORDER BY ingested_at)
