-- uses: curve_indexes, direction_scores
SELECT spot_id, observation_time, wind_speed_index,
    if(direction_deg IS NULL, NULL, coalesce(direction_score, 40)) AS wind_direction_index,
    (0.6 * wind_direction_index + 0.4 * wind_speed_index) * CASE
        WHEN round(wind_direction_index, 9) < 30 AND round(wind_speed_index, 9) < 30 THEN 0.6
        WHEN round(wind_direction_index, 9) < 50 AND round(wind_speed_index, 9) < 50 THEN 0.75
        ELSE 1 END AS wind_index
FROM curve_indexes JOIN direction_scores USING (spot_id, observation_time)
WHERE direction_type = 'WIND'
