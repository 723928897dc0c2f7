-- The five curves of every hour, each evaluated from a list of thresholds and a list of scores.
-- uses: thresholded_hours
WITH curves (spot_id, observation_time, curve, x, xs, ys, beyond) AS (
    SELECT spot_id, observation_time, 'wind_speed', wind_speed_kmh,
        [wind_optimal_max_kmh, wind_very_good_max_kmh, wind_good_max_kmh, wind_poor_max_kmh, wind_extreme_kmh],
        [100, 80, 40, 10, 0], 0
    FROM thresholded_hours
    UNION ALL
    SELECT spot_id, observation_time, 'swell_height', swell_height_m,
        [0, swell_height_low_max_m, swell_height_optimal_min_m,
            (swell_height_optimal_min_m + swell_height_optimal_max_m) / 2,
            swell_height_optimal_max_m, swell_height_large_min_m, swell_height_extreme_min_m],
        [0, 30, 65, 100, 65, 45, 10], 10 * swell_height_extreme_min_m / nullif(swell_height_m, 0)
    FROM thresholded_hours
    UNION ALL
    SELECT spot_id, observation_time, 'swell_period', swell_period_s,
        [0, period_too_short_s, period_optimal_min_s, (period_optimal_min_s + period_optimal_max_s) / 2,
            period_optimal_max_s, period_too_long_s],
        [0, 30, 65, 100, 65, 45], 45 * period_too_long_s / nullif(swell_period_s, 0)
    FROM thresholded_hours
    UNION ALL
    SELECT spot_id, observation_time, 'size', wave_height_m,
        [size_too_small_max_m, size_ideal_min_m, size_ideal_max_m, size_large_min_m, size_extreme_min_m],
        [20, 100, 100, 60, 0], 0
    FROM thresholded_hours
    UNION ALL
    SELECT spot_id, observation_time, 'tide', tide_position, [0, 0.25, 0.5, 0.75, 1],
        [tide_low_score, tide_low_mid_score, tide_mid_score, tide_high_mid_score, tide_high_score], NULL
    FROM thresholded_hours
), scored AS (
    SELECT spot_id, observation_time, curve,
        list_position(list_transform(xs, lambda threshold: x <= threshold), true) AS i,
        least(100, greatest(0, CASE WHEN i IS NULL THEN beyond WHEN i = 1 THEN ys[1]
            ELSE ys[i] - (ys[i] - ys[i - 1]) * (xs[i] - x) / (xs[i] - xs[i - 1]) END)) AS score
    FROM curves
    WHERE x IS NOT NULL AND list_count(xs || ys) = len(xs || ys)
)
SELECT spot_id, observation_time,
    max(score) FILTER (curve = 'wind_speed') AS wind_speed_index,
    max(score) FILTER (curve = 'swell_height') AS swell_height_index,
    max(score) FILTER (curve = 'swell_period') AS swell_period_index,
    max(score) FILTER (curve = 'size') AS size_index,
    max(score) FILTER (curve = 'tide') AS tide_index
FROM thresholded_hours LEFT JOIN scored USING (spot_id, observation_time)
GROUP BY ALL
