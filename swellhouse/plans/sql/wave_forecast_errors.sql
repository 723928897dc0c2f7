-- uses: issued_sea_forecasts, observed_wave_hours
SELECT spot_id, floor(epoch(observation_time - ingested_at) / 86400)::INT AS lead_days, count(*) AS forecasts,
    round(avg(wave_height - observed_height_m), 9) AS bias_m,
    round(avg(abs(wave_height - observed_height_m)), 9) AS mae_m,
    round(sqrt(avg((wave_height - observed_height_m) ** 2)), 9) AS rmse_m
FROM issued_sea_forecasts JOIN observed_wave_hours USING (spot_id, observation_time)
WHERE wave_height >= 0 AND ingested_at <= observation_time
GROUP BY ALL
