SELECT coalesce(getvariable('as_of'), DATE '2025-03-30') AS as_of
