SELECT * EXCLUDE (timezone, scoring) FROM surf_spots JOIN spot_profiles USING (spot_id)
