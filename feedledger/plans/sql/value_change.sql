-- Latest minus second newest concentration per county and pathogen series; inf - inf is null.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY county, pcr_pathogen_target
            ORDER BY sample_collection_date DESC, site_name COLLATE "C", pcr_gene_target COLLATE "C") AS rn
  FROM sample_history)
SELECT a.county, a.pcr_pathogen_target,
       a.normalized_pathogen_concentration AS latest_value,
       b.normalized_pathogen_concentration AS previous_value,
       CASE WHEN isnan(a.normalized_pathogen_concentration - b.normalized_pathogen_concentration) THEN NULL
            ELSE a.normalized_pathogen_concentration - b.normalized_pathogen_concentration END AS difference
FROM r a LEFT JOIN r b ON b.rn = 2 AND a.county = b.county AND a.pcr_pathogen_target = b.pcr_pathogen_target
WHERE a.rn = 1
