-- Latest value, date, change and previous date for every county and pathogen series, with its size.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY county, pcr_pathogen_target
            ORDER BY sample_collection_date DESC, site_name COLLATE "C", pcr_gene_target COLLATE "C") AS rn,
         count(*) OVER (PARTITION BY county, pcr_pathogen_target) AS n_samples
  FROM sample_history)
SELECT a.county, a.pcr_pathogen_target,
       a.normalized_pathogen_concentration AS latest_value, a.sample_collection_date AS latest_date,
       CASE WHEN isnan(a.normalized_pathogen_concentration - b.normalized_pathogen_concentration) THEN NULL
            ELSE a.normalized_pathogen_concentration - b.normalized_pathogen_concentration END AS difference,
       b.sample_collection_date AS previous_date, a.n_samples
FROM r a LEFT JOIN r b ON b.rn = 2 AND a.county = b.county AND a.pcr_pathogen_target = b.pcr_pathogen_target
WHERE a.rn = 1
