-- Stored samples of watched series, compared exactly.
SELECT h.* FROM sample_history h
WHERE h.county IN (SELECT county FROM watch_counties)
  AND h.pcr_pathogen_target IN (SELECT pcr_pathogen_target FROM watch_pathogens)
