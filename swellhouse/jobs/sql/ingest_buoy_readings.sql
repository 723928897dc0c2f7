-- uses: iso_times
SELECT platform_id, utc_time AS observation_time, variable, first(spot_id) OVER oldest_first AS spot_id,
    latitude, longitude, if(isfinite(value), value, NULL) AS value, value_qc, institution, doi, product_doi,
    first(log.ingested_at) OVER oldest_first AS ingested_at
FROM buoy_readings AS log JOIN iso_times USING (time_text)
WINDOW oldest_first AS (PARTITION BY platform_id, utc_time, variable ORDER BY log.ingested_at, id)
QUALIFY row_number() OVER (PARTITION BY platform_id, utc_time, variable ORDER BY log.ingested_at DESC, id DESC) = 1
