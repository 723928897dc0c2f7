-- uses: surf_scores, band_labels
WITH reweighted AS (
    SELECT *, (swell_pct * swell_index + wind_pct * wind_index + (100 - swell_pct - wind_pct) * tide_index) / 100
        AS total,
        1 + (round(total, 9) >= 30)::INT + (round(total, 9) >= 50)::INT + (round(total, 9) >= 70)::INT
            + (round(least(total - 85, swell_index - 75, wind_index - 70, tide_index - 50), 9) >= 0)::INT
                AS new_standing
    FROM (
        SELECT *, unnest([50, 50, 50, 60, 60, 60, 70, 70, 70]) AS swell_pct,
            unnest([20, 25, 30, 20, 25, 30, 20, 25, 30]) AS wind_pct
        FROM surf_scores NATURAL JOIN band_labels
    )
)
SELECT spot_id, swell_pct, wind_pct, count(*) AS scored_hours, avg(total) AS surf_index_avg,
    count(*) FILTER (new_standing > standing) AS hours_up, count(*) FILTER (new_standing < standing) AS hours_down
FROM reweighted
GROUP BY ALL
