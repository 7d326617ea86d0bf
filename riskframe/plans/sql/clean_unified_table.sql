SELECT * FROM cleaned WHERE burnout_target IS NOT NULL
