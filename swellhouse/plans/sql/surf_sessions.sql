-- uses: hourly_fact
SELECT spot_id, min(observation_time) AS first_hour, max(observation_time) AS last_hour, local_date,
    arg_min(local_observation_time, observation_time) AS local_start, count(*) AS session_hours,
    avg(surf_index) AS surf_index_avg, max(surf_index) AS surf_index_max
FROM (
    SELECT *, observation_time - to_hours(row_number() OVER (PARTITION BY spot_id ORDER BY observation_time)) AS run
    FROM hourly_fact
    WHERE surf_quality_band IN ('GOOD', 'VERY_GOOD', 'EXCELLENT')
)
GROUP BY spot_id, local_date, run
