-- uses: response_verdicts
SELECT *, count(*) FILTER (feed <> 'forecast' AND status = 'SUCCESS') OVER (PARTITION BY run_date) = 4 AS build_allowed
FROM (
    SELECT run_date, feed, count(*) AS responses, count(*) - count(row_count) AS rejected_responses,
        coalesce(sum(row_count), 0)::BIGINT AS rows_loaded, count(DISTINCT spot_id) AS spots,
        spots - count(DISTINCT spot_id) FILTER (row_count IS NOT NULL) AS failed_spots,
        if(failed_spots > 0, 'FAILED', 'SUCCESS') AS status
    FROM response_verdicts
    GROUP BY run_date, feed
)
