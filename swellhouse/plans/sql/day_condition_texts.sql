-- uses: day_headline
SELECT spot_id, local_date,
    printf('%.2f m', wave_height_m) AS wave_text, printf('%.2f m', swell_height_m) AS swell_text,
    printf('%.1f s', swell_period_s) AS period_text, printf('%.1f °C', sea_surface_temperature_c) AS water_text
FROM day_headline
