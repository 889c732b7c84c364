-- Incoming samples whose key is stored, beside the stored row.
WITH ff AS (
  SELECT file_id, feed_id, landed_at, poll_timestamp, header,
         starts_with(header, chr(65279)) AS has_bom,
         CASE WHEN starts_with(header, chr(65279)) THEN header[2:] ELSE header END AS h
  FROM feed_files),
fh AS (
  SELECT *, CASE WHEN regexp_full_match(h, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
                 THEN list_transform(regexp_extract_all(h || ',', '("(?:[^"]|"")*"|[^,"]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) END AS names
  FROM ff),
fl AS (
  SELECT *, coalesce(names, []) AS nm, len(names) AS n_columns FROM fh),
fo AS (
  SELECT *,
         list_filter(['Sample Collection Date', 'Site Name', 'County', 'PCR Pathogen Target', 'PCR Gene Target', 'Normalized Pathogen Concentration (gene copies/person/day)', 'Date/Time Updated'], lambda r: NOT list_contains(nm, r)) AS missing,
         list_filter(nm, lambda n: NOT list_contains(['Sample Collection Date', 'Site Name', 'County', 'PCR Pathogen Target', 'PCR Gene Target', 'Normalized Pathogen Concentration (gene copies/person/day)', 'Date/Time Updated'], n)) AS extra,
         len(list_distinct(nm)) < len(nm) AS duplicated,
         list_position(nm, 'Sample Collection Date') AS p_sample_collection_date,
         list_position(nm, 'Site Name') AS p_site_name,
         list_position(nm, 'County') AS p_county,
         list_position(nm, 'PCR Pathogen Target') AS p_pcr_pathogen_target,
         list_position(nm, 'PCR Gene Target') AS p_pcr_gene_target,
         list_position(nm, 'Normalized Pathogen Concentration (gene copies/person/day)') AS p_normalized_pathogen_concentration,
         list_position(nm, 'Date/Time Updated') AS p_date_updated
  FROM fl),
fk AS (
  SELECT *, len(missing) = 0 AND NOT duplicated AND names IS NOT NULL AS ok,
         row_number() OVER (ORDER BY landed_at, file_id) AS load_order
  FROM fo),
rs AS (
  SELECT file_id, record_no, record,
         CASE WHEN regexp_full_match(record, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') THEN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) END AS raw
  FROM feed_records),
rb AS (
  SELECT rs.*, coalesce(fk.ok, false) AS header_ok, fk.n_columns AS n_header, len(rs.raw) AS n_fields,
         (rs.raw IS NULL OR fk.n_columns IS NULL OR len(rs.raw) <> fk.n_columns) AS ragged,
         fk.poll_timestamp, fk.load_order, fk.p_sample_collection_date, fk.p_site_name, fk.p_county, fk.p_pcr_pathogen_target, fk.p_pcr_gene_target, fk.p_normalized_pathogen_concentration, fk.p_date_updated
  FROM rs LEFT JOIN fk USING (file_id)),
rt AS (
  SELECT file_id, record_no, record, header_ok, n_header, n_fields, ragged, poll_timestamp, load_order,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_sample_collection_date], '"') THEN replace(raw[p_sample_collection_date][2:-2], '""', '"') ELSE raw[p_sample_collection_date] END END AS sample_collection_date_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_site_name], '"') THEN replace(raw[p_site_name][2:-2], '""', '"') ELSE raw[p_site_name] END END AS site_name_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_county], '"') THEN replace(raw[p_county][2:-2], '""', '"') ELSE raw[p_county] END END AS county_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_pcr_pathogen_target], '"') THEN replace(raw[p_pcr_pathogen_target][2:-2], '""', '"') ELSE raw[p_pcr_pathogen_target] END END AS pcr_pathogen_target_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_pcr_gene_target], '"') THEN replace(raw[p_pcr_gene_target][2:-2], '""', '"') ELSE raw[p_pcr_gene_target] END END AS pcr_gene_target_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_normalized_pathogen_concentration], '"') THEN replace(raw[p_normalized_pathogen_concentration][2:-2], '""', '"') ELSE raw[p_normalized_pathogen_concentration] END END AS normalized_pathogen_concentration_text,
         CASE WHEN header_ok AND NOT ragged THEN CASE WHEN starts_with(raw[p_date_updated], '"') THEN replace(raw[p_date_updated][2:-2], '""', '"') ELSE raw[p_date_updated] END END AS date_updated_text
  FROM rb),
rp AS (
  SELECT *,
         CASE WHEN regexp_full_match(sample_collection_date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(sample_collection_date_text AS DATE) END AS sample_collection_date,
         CASE WHEN regexp_full_match(normalized_pathogen_concentration_text, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                THEN try_cast(normalized_pathogen_concentration_text AS DOUBLE)
              WHEN regexp_full_match(normalized_pathogen_concentration_text, '[+-]?(?:[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])')
                THEN CASE WHEN starts_with(normalized_pathogen_concentration_text, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
              WHEN regexp_full_match(normalized_pathogen_concentration_text, '[+-]?[nN][aA][nN]')
                THEN CAST('nan' AS DOUBLE) END AS normalized_pathogen_concentration,
         CASE WHEN regexp_full_match(date_updated_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+')
              THEN try_cast(regexp_replace(date_updated_text, '^(.{19}\.[0-9]{1,6})[0-9]*$', '\1') AS TIMESTAMP) END AS local_time
  FROM rt),
rz AS (
  SELECT *, timezone('America/Los_Angeles', local_time) AS later_instant FROM rp),
rc AS (
  SELECT *,
         CASE WHEN timezone('America/Los_Angeles', later_instant) = local_time THEN later_instant END AS date_updated
  FROM rz),
cl AS (
  SELECT *,
         CASE WHEN date_updated IS NOT NULL
              THEN CAST(round((epoch(local_time) - epoch(date_updated)) / 60) AS INTEGER) END AS utc_offset_minutes,
         CASE WHEN NOT header_ok THEN 'header' WHEN ragged THEN 'ragged'
              WHEN sample_collection_date IS NULL THEN 'date'
              WHEN normalized_pathogen_concentration IS NULL THEN 'value'
              WHEN date_updated IS NULL THEN 'update_time' END AS reject_reason
  FROM rc),
stamp AS (
  SELECT file_id, record_no, sample_collection_date, site_name_text AS site_name, county_text AS county,
         pcr_pathogen_target_text AS pcr_pathogen_target, pcr_gene_target_text AS pcr_gene_target,
         normalized_pathogen_concentration, date_updated, poll_timestamp, load_order
  FROM cl WHERE reject_reason IS NULL),
firsts_in_file AS (
  SELECT * FROM stamp QUALIFY row_number() OVER (PARTITION BY file_id, sample_collection_date, site_name, county, pcr_pathogen_target, pcr_gene_target ORDER BY record_no) = 1),
first_all AS (
  SELECT * FROM stamp QUALIFY row_number() OVER (PARTITION BY sample_collection_date, site_name, county, pcr_pathogen_target, pcr_gene_target ORDER BY load_order, record_no) = 1)

SELECT s.file_id, s.record_no, s.sample_collection_date, s.site_name, s.county, s.pcr_pathogen_target, s.pcr_gene_target,
       s.normalized_pathogen_concentration AS incoming_concentration, h.normalized_pathogen_concentration AS stored_concentration,
       s.date_updated AS incoming_date_updated, h.date_updated AS stored_date_updated, h.poll_timestamp AS stored_poll_timestamp,
       coalesce(NOT isnan(s.normalized_pathogen_concentration) AND NOT isnan(h.normalized_pathogen_concentration)
                AND s.normalized_pathogen_concentration = h.normalized_pathogen_concentration, false) AS same_value
FROM stamp s JOIN sample_history h USING (sample_collection_date, site_name, county, pcr_pathogen_target, pcr_gene_target)
