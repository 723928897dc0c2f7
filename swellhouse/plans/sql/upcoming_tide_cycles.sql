-- uses: as_of_date, tide_cycle_position
SELECT * FROM tide_cycle_position WHERE observation_time >= (FROM as_of_date) AND tide_position IS NOT NULL
