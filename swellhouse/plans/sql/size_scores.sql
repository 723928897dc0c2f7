-- uses: thresholded_hours, curve_indexes
SELECT spot_id, observation_time, wave_height_m, size_index
FROM thresholded_hours JOIN curve_indexes USING (spot_id, observation_time)
