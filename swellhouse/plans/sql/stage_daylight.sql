SELECT spot_id, observation_date, * EXCLUDE (spot_id, observation_date)
FROM daylight_days
QUALIFY row_number() OVER (PARTITION BY spot_id, observation_date ORDER BY ingested_at DESC, id DESC) = 1
