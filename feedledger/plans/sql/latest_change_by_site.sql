-- Latest against previous sample of each site and gene-target series.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY county, site_name, pcr_pathogen_target, pcr_gene_target
            ORDER BY sample_collection_date DESC) AS rn
  FROM sample_history)
SELECT a.county, a.site_name, a.pcr_pathogen_target, a.pcr_gene_target,
       a.normalized_pathogen_concentration AS latest_value, a.sample_collection_date AS latest_date,
       CASE WHEN isnan(a.normalized_pathogen_concentration - b.normalized_pathogen_concentration) THEN NULL
            ELSE a.normalized_pathogen_concentration - b.normalized_pathogen_concentration END AS difference,
       b.sample_collection_date AS previous_date,
       CAST(a.sample_collection_date - b.sample_collection_date AS INTEGER) AS days_between
FROM r a LEFT JOIN r b ON b.rn = 2 AND a.county = b.county AND a.site_name = b.site_name
  AND a.pcr_pathogen_target = b.pcr_pathogen_target AND a.pcr_gene_target = b.pcr_gene_target
WHERE a.rn = 1
