-- uses: iso_times
SELECT platform_id, variable, date_trunc('hour', utc_time) AS hour_start, count(*) AS readings,
    min(value) AS value_min, max(value) AS value_max, round(avg(value), 9) AS value_avg,
    count(*) FILTER (ingested_at > utc_time + INTERVAL 24 HOURS) AS late_readings
FROM (SELECT DISTINCT * FROM buoy_readings) JOIN iso_times USING (time_text)
WHERE value_qc IN (1, 2) AND isfinite(value)
GROUP BY ALL
