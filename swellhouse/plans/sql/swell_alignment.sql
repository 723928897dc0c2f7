-- uses: stage_marine
SELECT spot_id, observation_time, swell_direction_deg,
    min(abs(fmod(swell_direction_deg - centre + 180, 360) - 180)) AS swell_direction_alignment_deg
FROM stage_marine
LEFT JOIN (
    SELECT spot_id,
        (direction_min_deg + direction_max_deg) / 2 + if(direction_min_deg > direction_max_deg, 180, 0) AS centre
    FROM direction_windows
    WHERE direction_type = 'SWELL'
) USING (spot_id)
GROUP BY ALL
