-- uses: daily_fact
SELECT spot_id, local_date, spot_name, timezone, dense_rank() OVER (ORDER BY spot_name) AS spot_position,
    (row_number() OVER (PARTITION BY spot_id ORDER BY local_date))::INT AS day_position,
    strftime(local_date, '%A %d %B %Y') AS day_label
FROM daily_fact
