-- Ten checks of the stored history: nulls per column, NaN concentrations, keys stored twice.
WITH c AS (
  SELECT count(*) FILTER (WHERE sample_collection_date IS NULL) AS null_sample_collection_date,
         count(*) FILTER (WHERE site_name IS NULL) AS null_site_name,
         count(*) FILTER (WHERE county IS NULL) AS null_county,
         count(*) FILTER (WHERE pcr_pathogen_target IS NULL) AS null_pcr_pathogen_target,
         count(*) FILTER (WHERE pcr_gene_target IS NULL) AS null_pcr_gene_target,
         count(*) FILTER (WHERE normalized_pathogen_concentration IS NULL) AS null_normalized_pathogen_concentration,
         count(*) FILTER (WHERE date_updated IS NULL) AS null_date_updated,
         count(*) FILTER (WHERE poll_timestamp IS NULL) AS null_poll_timestamp,
         count(*) FILTER (WHERE isnan(normalized_pathogen_concentration)) AS nan_concentration
  FROM sample_history),
d AS (
  SELECT count(*) AS duplicate_key FROM (
    SELECT 1 FROM sample_history
    GROUP BY sample_collection_date, site_name, county, pcr_pathogen_target, pcr_gene_target
    HAVING count(*) > 1))
SELECT check_name, violations, violations = 0 AS passed FROM (
  UNPIVOT (SELECT * FROM c, d) ON COLUMNS(*) INTO NAME check_name VALUE violations)
