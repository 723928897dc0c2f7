-- uses: hourly_fact, daily_fact, band_labels
SELECT spot_id, local_date, surf_index_avg AS daily_surf_index, days.band_label AS daily_quality,
    strftime(local_observation_time, '%H:%M') AS best_time, hours.band_label AS best_quality,
    surf_index AS best_surf_index, round_even(round(surf_index, 9), 0)::INT || '/100' AS best_index_text,
    wave_height_m, swell_height_m, swell_period_s, sea_surface_temperature_c,
    tide_phase[1] || lower(tide_phase[2:]) AS tide_phase_label
FROM (FROM hourly_fact NATURAL JOIN band_labels) AS hours
JOIN (FROM daily_fact NATURAL JOIN band_labels) AS days USING (spot_id, local_date)
QUALIFY row_number() OVER (PARTITION BY spot_id, local_date ORDER BY round(surf_index, 9) DESC, observation_time) = 1
