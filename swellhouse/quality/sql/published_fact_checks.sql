-- uses: scored_conditions, hourly_fact, expected_hours, band_labels
WITH hours AS (
    SELECT 'ungated' AS target, * FROM scored_conditions
    UNION ALL
    SELECT 'published', * FROM scored_conditions SEMI JOIN hourly_fact USING (spot_id, observation_time)
), findings AS (
    SELECT target, 'index_null' AS check_name FROM hours WHERE surf_index IS NULL
    UNION ALL
    SELECT target, 'outside_light' FROM hours WHERE NOT is_surfable_light
    UNION ALL
    SELECT target, 'tide_range' FROM hours WHERE tide_position NOT BETWEEN 0 AND 1 OR tide_index NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT target, 'tide_nulls' FROM hours
    WHERE coalesce(tide_position, tide_index) IS NOT NULL AND tide_position + tide_index + water_level_m IS NULL
    UNION ALL
    SELECT target, 'missing_hours'
    FROM expected_hours JOIN (SELECT DISTINCT target, spot_id, local_date FROM hours) USING (spot_id, local_date)
    ANTI JOIN hours USING (target, spot_id, observation_time)
    UNION ALL
    SELECT target, 'band_counts' FROM hours LEFT JOIN band_labels USING (surf_quality_band)
    GROUP BY target, spot_id, local_date HAVING count(band_label) <> count(surf_index)
)
SELECT target, check_name, count(findings.target) AS violations, violations = 0 AS passed
FROM (
    SELECT target,
        unnest(['index_null', 'outside_light', 'tide_range', 'tide_nulls', 'missing_hours', 'band_counts'])
            AS check_name
    FROM (SELECT unnest(['published', 'ungated']) AS target)
) LEFT JOIN findings USING (target, check_name)
GROUP BY target, check_name
