-- uses: hourly_fact
SELECT spot_id, local_date, spot_name, timezone, local_date AS forecast_date,
    avg(surf_index) AS surf_index_avg, avg(swell_index) AS swell_index_avg, avg(wind_index) AS wind_index_avg,
    avg(tide_index) AS tide_index_avg, min(surf_index) AS surf_index_min, max(surf_index) AS surf_index_max,
    count(surf_index) AS scored_hours,
    count_if(surf_quality_band = 'EXCELLENT')::BIGINT AS excellent_hours,
    count_if(surf_quality_band = 'VERY_GOOD')::BIGINT AS very_good_hours,
    count_if(surf_quality_band = 'GOOD')::BIGINT AS good_hours,
    count_if(surf_quality_band = 'FAIR')::BIGINT AS fair_hours,
    count_if(surf_quality_band = 'POOR')::BIGINT AS poor_hours,
    first(local_observation_time ORDER BY round(surf_index, 9) DESC, local_observation_time) AS best_hour,
    first(surf_index ORDER BY round(surf_index, 9) DESC, local_observation_time) AS best_surf_index,
    avg(COLUMNS(['wave_height_m', 'swell_height_m', 'swell_period_s', 'wind_speed_kmh'])) AS 'avg_\0',
    avg(water_level_m) AS avg_tide_level_m,
    CASE WHEN round(surf_index_avg, 9) < 30 THEN 'POOR' WHEN round(surf_index_avg, 9) < 50 THEN 'FAIR'
        WHEN round(surf_index_avg, 9) < 70 THEN 'GOOD'
        WHEN round(least(surf_index_avg - 85, swell_index_avg - 75, wind_index_avg - 70, tide_index_avg - 50), 9) < 0
        THEN 'VERY_GOOD' ELSE 'EXCELLENT' END AS surf_quality_band
FROM hourly_fact
GROUP BY spot_id, local_date, spot_name, timezone
