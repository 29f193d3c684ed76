SELECT 'staging' AS table_name, DATE '2025-03-01' AS dtstatdate, count(*) AS rows
FROM @INGEST@ i WHERE imp_date = '2025-03-01'
UNION ALL
SELECT 'fact', DATE '2025-03-01', count(*) FROM @INGEST@ i WHERE imp_date = '2025-03-01'
UNION ALL
SELECT 'snapshot', DATE '2025-03-01', count(*) FROM @SQL:register_snapshot@ s
UNION ALL
SELECT 'bitmap', DATE '2025-03-01', count(*) FROM @SQL:activity_bitmap@ b
