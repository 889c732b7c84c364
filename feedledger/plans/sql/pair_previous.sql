-- Newest and second newest sample of every county and pathogen series.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY county, pcr_pathogen_target
            ORDER BY sample_collection_date DESC, site_name COLLATE "C", pcr_gene_target COLLATE "C") AS rn
  FROM sample_history)
SELECT a.county, a.pcr_pathogen_target,
       a.normalized_pathogen_concentration AS latest_value, a.sample_collection_date AS latest_date,
       a.site_name AS latest_site, a.pcr_gene_target AS latest_gene,
       b.normalized_pathogen_concentration AS previous_value, b.sample_collection_date AS previous_date,
       b.site_name AS previous_site, b.pcr_gene_target AS previous_gene
FROM r a LEFT JOIN r b ON b.rn = 2 AND a.county = b.county AND a.pcr_pathogen_target = b.pcr_pathogen_target
WHERE a.rn = 1
