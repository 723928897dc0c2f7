-- uses: fetch_plan, response_verdicts, station_answers
WITH answers AS (SELECT DISTINCT * FROM api_responses WHERE run_date = '2025-03-31'),
accepted AS (
    SELECT spot_id, feed FROM response_verdicts WHERE run_date = '2025-03-31' AND row_count IS NOT NULL
    UNION SELECT spot_id, 'stations' FROM station_answers WHERE run_date = '2025-03-31'
)
SELECT spot_id, feed, DATE '2025-03-31' AS run_date, fetch_plan.tide_station_id,
    if(count(response_id) = 0, 'NO_RESPONSE', 'REJECTED') AS outcome, count(response_id) AS responses,
    last(response_id ORDER BY fetched_at, response_id) AS last_response_id, max(fetched_at) AS last_fetched_at,
    last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM fetch_plan ANTI JOIN accepted USING (spot_id, feed) LEFT JOIN answers USING (spot_id, feed)
GROUP BY spot_id, feed, fetch_plan.tide_station_id
