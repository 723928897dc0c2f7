-- uses: spot_dimension
SELECT *, spot_id IN (SELECT spot_id FROM spot_dimension) AS spot_ok,
    coalesce(direction_type IN ('SWELL', 'WIND'), false) AS type_ok,
    coalesce(direction_min_deg BETWEEN 0 AND 360 AND direction_max_deg BETWEEN 0 AND 360, false) AS angles_ok,
    coalesce(preference_level IN ('PRIMARY', 'SECONDARY'), false) AS level_ok, source IS NOT NULL AS source_ok
FROM direction_windows
