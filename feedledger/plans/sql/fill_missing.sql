-- The watched-series report: one row per watched pair, newest value, change from the second
-- newest sample and its date; has_data is false (values null) for a series without samples.
WITH grid AS (
  SELECT CAST(row_number() OVER (ORDER BY c.list_order, p.list_order) AS INTEGER) AS report_position,
         c.county, p.pcr_pathogen_target
  FROM watch_counties c, watch_pathogens p),
r AS (
  SELECT *, row_number() OVER (PARTITION BY county, pcr_pathogen_target
            ORDER BY sample_collection_date DESC, site_name COLLATE "C", pcr_gene_target COLLATE "C") AS rn
  FROM sample_history),
pairs AS (
  SELECT a.county, a.pcr_pathogen_target,
         a.normalized_pathogen_concentration AS latest_value, a.sample_collection_date AS latest_date,
         CASE WHEN isnan(a.normalized_pathogen_concentration - b.normalized_pathogen_concentration) THEN NULL
              ELSE a.normalized_pathogen_concentration - b.normalized_pathogen_concentration END AS difference,
         b.sample_collection_date AS previous_date
  FROM r a LEFT JOIN r b ON b.rn = 2 AND a.county = b.county AND a.pcr_pathogen_target = b.pcr_pathogen_target
  WHERE a.rn = 1)
SELECT g.report_position, g.county, g.pcr_pathogen_target, p.latest_value, p.latest_date, p.difference,
       p.previous_date, p.latest_date IS NOT NULL AS has_data
FROM grid g LEFT JOIN pairs p ON g.county = p.county AND g.pcr_pathogen_target = p.pcr_pathogen_target
