-- uses: daily_fact, nearby_spots
SELECT spot_id, local_date, surf_index_avg, coalesce(alternatives, 0) AS alternatives,
    better_spot_id, better_index_avg, distance_km
FROM daily_fact
LEFT JOIN (
    SELECT own.spot_id, own.local_date, count(*) OVER spot_day AS alternatives,
        other_id AS better_spot_id, other.surf_index_avg AS better_index_avg, distance_km
    FROM daily_fact AS own
    JOIN nearby_spots USING (spot_id)
    JOIN daily_fact AS other ON other.spot_id = other_id AND other.local_date = own.local_date
    WHERE round(other.surf_index_avg, 9) > round(own.surf_index_avg, 9)
    WINDOW spot_day AS (PARTITION BY own.spot_id, own.local_date)
    QUALIFY row_number() OVER (spot_day ORDER BY round(other.surf_index_avg, 9) DESC, other_id) = 1
) USING (spot_id, local_date)
