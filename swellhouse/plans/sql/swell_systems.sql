-- uses: stage_marine, nearby_spots
WITH RECURSIVE swell_days AS (
    SELECT spot_id, observation_time::DATE AS swell_date, max(swell_height_m) AS peak_m
    FROM stage_marine SEMI JOIN surf_spots USING (spot_id)
    GROUP BY ALL
    HAVING peak_m >= 2
), reached AS (
    SELECT spot_id, swell_date, spot_id AS member_id, swell_date AS member_date, peak_m FROM swell_days
    UNION
    SELECT reached.spot_id, reached.swell_date, linked.spot_id, linked.swell_date, linked.peak_m
    FROM reached
    JOIN nearby_spots ON nearby_spots.spot_id = member_id
    JOIN swell_days AS linked ON linked.spot_id = other_id AND abs(linked.swell_date - member_date) <= 1
)
SELECT spot_id, swell_date, min(member_date) AS system_date,
    first(member_id ORDER BY member_date, member_id) AS system_spot_id,
    count(*) AS system_size, max(peak_m) AS system_peak_m
FROM reached
GROUP BY ALL
