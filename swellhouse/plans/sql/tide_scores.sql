-- uses: thresholded_hours, curve_indexes
SELECT spot_id, observation_time, tide_position, tide_index,
    max(if(tide_index IS NULL, NULL, observation_time)) OVER (PARTITION BY spot_id)
        AS last_reliable_tide_observation_time
FROM thresholded_hours JOIN curve_indexes USING (spot_id, observation_time)
