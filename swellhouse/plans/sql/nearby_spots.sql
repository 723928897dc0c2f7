-- Every spot with itself and the spots within 50 km, by comparing them all.
SELECT here.spot_id, there.spot_id AS other_id,
    2 * 6371 * asin(least(1, sqrt(sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * sin(radians(there.longitude - here.longitude) / 2) ** 2))) AS distance_km
FROM surf_spots AS here JOIN surf_spots AS there ON there.latitude BETWEEN here.latitude - 1 AND here.latitude + 1
WHERE distance_km <= 50
