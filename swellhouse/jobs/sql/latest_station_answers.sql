-- uses: station_answers
SELECT spot_id, doc
FROM station_answers
QUALIFY row_number() OVER (PARTITION BY spot_id ORDER BY fetched_at DESC, response_id DESC) = 1
