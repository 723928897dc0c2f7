-- uses: merged_marine_hours
SELECT * EXCLUDE (response_id) FROM merged_marine_hours
