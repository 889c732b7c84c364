-- Every watched county with every watched pathogen, county first, numbered in report order.
SELECT CAST(row_number() OVER (ORDER BY c.list_order, p.list_order) AS INTEGER) AS report_position,
       c.county, p.pcr_pathogen_target,
       CAST(c.list_order AS INTEGER) AS county_position, CAST(p.list_order AS INTEGER) AS pathogen_position
FROM watch_counties c, watch_pathogens p
