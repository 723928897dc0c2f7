-- The hourly responses that can be loaded, with their readable times as `instants`.
-- uses: hourly_responses, iso_times
WITH entries AS (
    SELECT response_id, feed, unnest(times[:shortest]) AS time_text, unnest(range(shortest)) AS step
    FROM hourly_responses
), timed AS (
    SELECT response_id, list(if(feed = 'forecast', utc_time, clock_time) ORDER BY step) AS readable
    FROM entries JOIN iso_times USING (time_text)
    GROUP BY response_id
)
SELECT * EXCLUDE (times, readable), coalesce(readable, []) AS instants
FROM hourly_responses LEFT JOIN timed USING (response_id)
WHERE CASE
    WHEN feed IN ('weather_history', 'marine_history') THEN variables = 7 AND len(instants) = shortest
    WHEN feed = 'forecast' THEN variables = 42 AND latitude + longitude IS NOT NULL
        AND list_unique(instants) = len(times)
    WHEN feed IN ('weather', 'marine') THEN list_unique(instants) = len(times) END
