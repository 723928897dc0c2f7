-- Every text among the buoy times and in the response bodies that is a real ISO time.
WITH texts AS (
    SELECT time_text FROM buoy_readings
    UNION
    SELECT unnest(regexp_extract_all(body, '"(\d{4}-[^"]*)"', 1)) FROM api_responses
), parts AS (
    SELECT time_text, regexp_extract(time_text,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'seconds', 'sign', 'hours', 'minutes']) AS part
    FROM texts
)
SELECT time_text, try_cast(part.clock || coalesce(nullif(part.seconds, ''), ':00') AS TIMESTAMP) AS clock_time,
    clock_time - to_minutes(coalesce(
        try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0)) AS utc_time
FROM parts
WHERE year(clock_time) > 0
