-- uses: response_verdicts
SELECT response_id, feed, run_date, spot_id, attempt,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'HTTP' WHEN doc IS NULL THEN 'NOT_JSON'
        ELSE 'INVALID' END AS reason,
    count(row_count) OVER (PARTITION BY feed, run_date, spot_id) > 0 AS recovered
FROM response_verdicts
QUALIFY row_count IS NULL
