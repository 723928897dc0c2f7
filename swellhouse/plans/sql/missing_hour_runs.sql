-- uses: expected_hours, stage_weather, stage_marine, tide_rate_phase
WITH missing AS (
    SELECT 'weather' AS feed, * FROM expected_hours ANTI JOIN stage_weather USING (spot_id, observation_time)
    UNION ALL
    SELECT 'marine', * FROM expected_hours ANTI JOIN stage_marine USING (spot_id, observation_time)
    UNION ALL
    SELECT 'tides', * FROM expected_hours ANTI JOIN tide_rate_phase USING (spot_id, observation_time)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY spot_id, feed, local_date ORDER BY observation_time) AS step FROM missing
)
SELECT spot_id, feed, local_date, min(observation_time) AS first_missing, max(observation_time) AS last_missing,
    count(*) AS missing_hours
FROM numbered
GROUP BY spot_id, feed, local_date, observation_time - to_hours(step)
