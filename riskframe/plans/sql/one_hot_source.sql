SELECT 'dataset_source_' || dataset_source AS column_name,
       CAST(row_number() OVER (ORDER BY dataset_source COLLATE "C") AS INTEGER) AS position, count(*) AS n_ones
FROM cleaned GROUP BY dataset_source
