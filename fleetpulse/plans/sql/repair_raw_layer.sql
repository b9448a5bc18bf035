SELECT DISTINCT * REPLACE (CAST(ctime AS DATE) AS day_of_year) FROM ods_records
