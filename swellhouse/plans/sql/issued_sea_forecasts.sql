FROM marine_hours
QUALIFY row_number() OVER (PARTITION BY spot_id, observation_time, ingested_at ORDER BY id DESC) = 1
