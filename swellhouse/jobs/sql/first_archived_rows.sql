-- uses: hourly_response_rows
SELECT feed, spot_id, observation_time, surf_spots.latitude, surf_spots.longitude, v
FROM hourly_response_rows JOIN surf_spots USING (spot_id)
QUALIFY row_number() OVER (PARTITION BY feed, spot_id, observation_time ORDER BY ingested_at, response_id, step) = 1
