SELECT feature, median(value) AS median, count_if(value IS NULL) AS filled
FROM feature_long GROUP BY feature
