-- uses: hourly_fact
FROM (
    SELECT spot_id, local_date, opening.observation_time AS window_start, opening.local_observation_time AS local_start,
        avg(hours.surf_index) AS surf_index_avg, min(hours.surf_index) AS surf_index_min
    FROM hourly_fact AS opening JOIN hourly_fact AS hours USING (spot_id, local_date)
    WHERE epoch(hours.observation_time - opening.observation_time) IN (0, 3600, 7200)
    GROUP BY ALL
    HAVING count(*) = 3
)
QUALIFY row_number() OVER (PARTITION BY spot_id, local_date ORDER BY round(surf_index_avg, 9) DESC, window_start) = 1
