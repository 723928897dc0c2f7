-- uses: surf_conditions
WITH edged AS (
    FROM direction_windows WHERE direction_min_deg + direction_max_deg IS NOT NULL
), main AS (
    SELECT spot_id, direction_type,
        fmod(max(direction_min_deg), 360) AS main_start, fmod(max(direction_max_deg), 360) AS main_end
    FROM edged WHERE preference_level = 'PRIMARY' GROUP BY ALL
), arcs AS (
    SELECT spot_id, direction_type, main_start AS opens, main_end AS closes, 'main' AS side FROM main
    UNION ALL
    SELECT spot_id, direction_type, fmod(direction_min_deg, 360) AS opens, fmod(direction_max_deg, 360) AS closes,
        CASE WHEN closes = main_start THEN 'before' WHEN opens = main_end THEN 'after' END
    FROM edged JOIN main USING (spot_id, direction_type) WHERE preference_level = 'SECONDARY'
), candidates AS (
    SELECT *, fmod(direction_deg - opens, 360) / nullif(fmod(closes - opens, 360), 0) AS f,
        CASE side WHEN 'before' THEN opens WHEN 'after' THEN closes END AS outer_edge
    FROM (
        SELECT spot_id, observation_time, unnest(['SWELL', 'WIND']) AS direction_type,
            unnest([swell_direction_deg, wind_direction_deg]) AS direction_deg
        FROM surf_conditions
    ) LEFT JOIN arcs USING (spot_id, direction_type)
)
SELECT spot_id, observation_time, direction_type, direction_deg,
    max(greatest(
        CASE WHEN f > 1 THEN NULL WHEN side = 'main' THEN 100 - 70 * abs(f - 0.5)
            WHEN side = 'before' THEN 45 + 20 * f WHEN side = 'after' THEN 65 - 20 * f END,
        45 * (1 - abs(fmod(direction_deg - outer_edge + 180, 360) - 180) / 180))) AS direction_score
FROM candidates
GROUP BY ALL
