-- uses: curve_indexes, direction_scores
SELECT spot_id, observation_time, swell_height_index, swell_period_index,
    if(direction_deg IS NULL, NULL, coalesce(direction_score, 0)) AS calculated_swell_direction_index,
    swell_height_index / 2 + (swell_period_index + calculated_swell_direction_index) / 4 AS swell_index
FROM curve_indexes JOIN direction_scores USING (spot_id, observation_time)
WHERE direction_type = 'SWELL'
