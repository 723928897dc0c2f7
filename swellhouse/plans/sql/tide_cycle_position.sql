-- uses: surf_conditions, tide_turning_points
WITH bounded AS (
    SELECT spot_id, observation_time, water_level_m,
        max(turning_time) FILTER (turning_time <= observation_time) AS previous_turning_time,
        arg_max(turning_level, turning_time) FILTER (turning_time <= observation_time) AS previous_turning_level,
        min(turning_time) FILTER (turning_time > observation_time) AS next_turning_time,
        arg_min(turning_level, turning_time) FILTER (turning_time > observation_time) AS next_turning_level
    FROM surf_conditions LEFT JOIN tide_turning_points USING (spot_id)
    GROUP BY ALL
), scaled AS (
    SELECT *, (water_level_m - least(previous_turning_level, next_turning_level))
        / nullif(abs(previous_turning_level - next_turning_level), 0) AS share
    FROM bounded
)
SELECT * EXCLUDE (share), CASE WHEN share < 0 THEN 0 WHEN share > 1 THEN 1 ELSE share END AS tide_position
FROM scaled
