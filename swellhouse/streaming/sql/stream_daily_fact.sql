-- uses: daily_fact
SELECT spot_id, local_date, scored_hours, surf_index_avg, best_hour, best_surf_index, surf_quality_band
FROM daily_fact
