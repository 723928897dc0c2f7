-- uses: thresholded_hours, surf_scores, swell_scores, wind_scores, size_scores, tide_scores
SELECT thresholded_hours.*, wind_scores.* EXCLUDE (spot_id, observation_time),
    swell_scores.* EXCLUDE (spot_id, observation_time), size_index, surf_scores.tide_index, surf_index,
    surf_quality_band, last_reliable_tide_observation_time
FROM thresholded_hours
JOIN wind_scores USING (spot_id, observation_time)
JOIN swell_scores USING (spot_id, observation_time)
JOIN size_scores USING (spot_id, observation_time)
JOIN tide_scores USING (spot_id, observation_time)
JOIN surf_scores USING (spot_id, observation_time)
