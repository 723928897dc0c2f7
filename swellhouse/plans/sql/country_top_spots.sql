-- uses: daily_fact
SELECT country, local_date,
    (row_number() OVER (country_day ORDER BY round(surf_index_avg, 9) DESC, spot_id))::INT AS spot_rank,
    spot_id, daily_fact.spot_name, surf_index_avg, surf_quality_band, best_hour,
    count(*) OVER country_day AS ranked_spots
FROM daily_fact JOIN surf_spots USING (spot_id)
WHERE country IS NOT NULL
WINDOW country_day AS (PARTITION BY country, local_date)
QUALIFY spot_rank <= 5
