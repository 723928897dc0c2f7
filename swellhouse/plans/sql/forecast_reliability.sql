-- uses: forecast_evolution
SELECT spot_id, forecast_horizon_days, measure, count(*) AS revisions, round(avg(revision), 9) AS mean_revision,
    avg(abs(revision)) AS mean_absolute_revision, sqrt(avg(revision ** 2)) AS rms_revision
FROM (
    SELECT spot_id, forecast_horizon_days,
        unnest(['temperature', 'wind_speed', 'wind_gusts', 'precipitation', 'cloud_cover', 'wind_direction'])
            AS measure,
        unnest([temperature_revision_c, wind_speed_revision_kmh, wind_gusts_revision_kmh, precipitation_revision_mm,
            cloud_cover_revision_pct,
            fmod(forecast_wind_direction_deg - latest_forecast_wind_direction_deg + 180, 360) - 180]) AS revision
    FROM forecast_evolution
)
WHERE revision IS NOT NULL
GROUP BY ALL
