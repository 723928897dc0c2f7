-- uses: as_of_date, expected_hours, scored_conditions
SELECT spot_id, local_date, count(*) AS hours_expected,
    count(*) FILTER (observation_time::DATE - (FROM as_of_date) BETWEEN 0 AND 6) AS hours_in_horizon,
    count(is_surfable_light) AS hours_usable,
    hours_in_horizon = hours_expected AND hours_usable = hours_expected AND bool_or(is_surfable_light) AS is_complete
FROM expected_hours
LEFT JOIN (
    FROM scored_conditions
    WHERE COLUMNS([
        'first_light', 'last_light', 'sunrise', 'sunset', 'wave_height_m', 'wave_period_s', 'wave_direction_deg',
        'swell_height_m', 'swell_period_s', 'swell_direction_deg', 'wind_speed_kmh', 'wind_gusts_kmh',
        'wind_direction_deg', 'sea_surface_temperature_c', 'water_level_m', 'tide_rate_m_per_hour', 'surf_index',
        'size_index']) IS NOT NULL
) USING (spot_id, local_date, observation_time)
GROUP BY spot_id, local_date
