-- Days from collection to the storing poll's UTC date, per county, site and pathogen.
WITH d AS (
  SELECT county, site_name, pcr_pathogen_target,
         CAST(floor(poll_timestamp / 86400) AS INTEGER) - CAST(sample_collection_date - DATE '1970-01-01' AS INTEGER) AS delay
  FROM sample_history)
SELECT county, site_name, pcr_pathogen_target, count(*) AS n_samples,
       CAST(min(delay) AS INTEGER) AS min_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay
FROM d GROUP BY ALL
