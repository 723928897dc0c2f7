-- uses: surf_conditions
SELECT spot_id, observation_time AS turning_time, water_level_m AS turning_level,
    if(tide_phase = 'RISING', 'HIGH', 'LOW') AS turning_kind
FROM surf_conditions
WHERE tide_phase IN ('RISING', 'FALLING')
QUALIFY lead(tide_phase) OVER (PARTITION BY spot_id ORDER BY observation_time) <> tide_phase
