-- uses: historical_fact
SELECT *, swell_hours / sum(swell_hours) OVER (PARTITION BY spot_id) AS hour_share
FROM (
    SELECT spot_id, floor(fmod(swell_direction_deg + 11.25, 360) / 22.5)::INT AS sector,
        least(floor(swell_height_m), 4)::INT AS height_class, count(*) AS swell_hours
    FROM historical_fact
    WHERE swell_height_m >= 0 AND swell_direction_deg BETWEEN 0 AND 360
    GROUP BY ALL
)
