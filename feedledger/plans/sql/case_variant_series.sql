-- County or pathogen texts that differ only by case or surrounding white space.
WITH t AS (
  SELECT 'county' AS column_name, county AS stored_text, count(*) AS n_rows FROM sample_history GROUP BY county
  UNION ALL
  SELECT 'pcr_pathogen_target', pcr_pathogen_target, count(*) FROM sample_history GROUP BY pcr_pathogen_target),
n AS (SELECT *, lower(regexp_replace(stored_text, '^\s+|\s+$', '', 'g')) AS normal_form FROM t),
v AS (SELECT column_name, normal_form, count(*) AS n_variants FROM n GROUP BY ALL HAVING count(*) >= 2)
SELECT n.column_name, n.stored_text, n.normal_form, n.n_rows, v.n_variants
FROM n JOIN v USING (column_name, normal_form)
