-- Every stored county and pathogen series with its size, sites, genes and date range.
SELECT county, pcr_pathogen_target, count(*) AS n_samples, count(DISTINCT site_name) AS n_sites,
       count(DISTINCT pcr_gene_target) AS n_genes, min(sample_collection_date) AS first_date,
       max(sample_collection_date) AS last_date
FROM sample_history GROUP BY county, pcr_pathogen_target
