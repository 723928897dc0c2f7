SELECT feed, time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(earlier_by) AS window_start,
    count(*) AS responses, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (attempt > 1) AS retries, failures >= 2 AND failures * 10 >= responses AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier_by FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses))
GROUP BY feed, window_start
