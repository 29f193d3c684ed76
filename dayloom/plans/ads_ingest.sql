SELECT * FROM @INGEST@ i WHERE imp_date = '2025-03-10'
