SELECT feature, burnout_target, median(value) AS median, count_if(value IS NULL) AS filled
FROM feature_long WHERE burnout_target IS NOT NULL GROUP BY feature, burnout_target
