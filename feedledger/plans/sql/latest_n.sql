-- The two newest samples of every county and pathogen series.
SELECT * FROM (
  SELECT sample_collection_date, site_name, county, pcr_pathogen_target, pcr_gene_target,
         normalized_pathogen_concentration,
         CAST(row_number() OVER (PARTITION BY county, pcr_pathogen_target
              ORDER BY sample_collection_date DESC, site_name COLLATE "C", pcr_gene_target COLLATE "C") AS INTEGER) AS row_num
  FROM sample_history) WHERE row_num <= 2
