-- What each past load stored: rows, series and date range per poll time.
SELECT poll_timestamp, count(*) AS n_rows, count(DISTINCT (county, pcr_pathogen_target)) AS n_series,
       min(sample_collection_date) AS min_collection_date, max(sample_collection_date) AS max_collection_date,
       max(date_updated) AS max_date_updated
FROM sample_history GROUP BY poll_timestamp
