SELECT dataset_source, count(*) AS n_rows, count(*) / (SELECT count(*) FROM unified)::DOUBLE AS share
FROM unified GROUP BY dataset_source
UNION ALL
SELECT 'ALL', count(*), 1.0 FROM unified
