-- uses: hourly_fact
SELECT spot_id, local_date,
    (row_number() OVER (PARTITION BY spot_id, local_date ORDER BY observation_time))::INT AS line_number,
    strftime(local_observation_time, '%H:%M') AS local_time, surf_index, surf_quality_band AS quality,
    wave_height_m AS wave_m, swell_height_m AS swell_m, swell_period_s, wind_speed_kmh AS wind_kmh,
    wind_gusts_kmh AS gusts_kmh, wind_condition, wind_index, tide_phase AS tide
FROM hourly_fact
