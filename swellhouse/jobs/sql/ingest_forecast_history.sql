-- uses: hourly_response_rows
SELECT * EXCLUDE (id, response_id)
FROM (
    SELECT spot_id, observation_time, n AS forecast_horizon_days, latitude, longitude,
        v['temperature_2m_previous_day' || n] AS temperature_2m, v['wind_speed_10m_previous_day' || n]
            AS wind_speed_10m,
        v['wind_direction_10m_previous_day' || n] AS wind_direction_10m,
        v['wind_gusts_10m_previous_day' || n] AS wind_gusts_10m, v['precipitation_previous_day' || n] AS precipitation,
        v['cloud_cover_previous_day' || n] AS cloud_cover, ingested_at, response_id
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS n FROM hourly_response_rows WHERE feed = 'forecast')
    UNION ALL BY NAME
    FROM forecast_history
)
QUALIFY row_number() OVER (PARTITION BY spot_id, observation_time, forecast_horizon_days
    ORDER BY id IS NULL DESC, ingested_at DESC, coalesce(id, response_id) DESC) = 1
