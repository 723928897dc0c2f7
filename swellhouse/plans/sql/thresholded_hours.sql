-- uses: surf_conditions, tide_cycle_position
SELECT surf_conditions.*, tide_position, unnest(scoring)
FROM surf_conditions
JOIN tide_cycle_position USING (spot_id, observation_time)
JOIN spot_profiles USING (spot_id)
WHERE scoring IS DISTINCT FROM NULL
