-- uses: swell_scores, wind_scores, tide_scores
SELECT spot_id, observation_time, swell_index, wind_index, tide_index,
    0.6 * swell_index + 0.25 * wind_index + 0.15 * tide_index AS surf_index,
    CASE WHEN round(surf_index, 9) < 30 THEN 'POOR' WHEN round(surf_index, 9) < 50 THEN 'FAIR'
        WHEN round(surf_index, 9) < 70 THEN 'GOOD' WHEN surf_index IS NULL THEN NULL
        WHEN round(least(surf_index - 85, swell_index - 75, wind_index - 70, tide_index - 50), 9) < 0 THEN 'VERY_GOOD'
        ELSE 'EXCELLENT' END AS surf_quality_band
FROM swell_scores NATURAL JOIN wind_scores NATURAL JOIN tide_scores
