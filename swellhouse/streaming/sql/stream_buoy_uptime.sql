-- uses: iso_times
WITH instants AS (
    SELECT platform_id, utc_time,
        utc_time - lag(utc_time) OVER (PARTITION BY platform_id ORDER BY utc_time) > INTERVAL 3 HOURS AS after_outage
    FROM (SELECT DISTINCT platform_id, utc_time FROM buoy_readings JOIN iso_times USING (time_text))
)
SELECT platform_id, min(utc_time) AS first_report, max(utc_time) AS last_report, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY platform_id ORDER BY utc_time) AS outages FROM instants
)
GROUP BY platform_id, outages
