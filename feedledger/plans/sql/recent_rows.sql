-- Stored rows polled since 2024-09-23 00:00 UTC or published since 2024-09-22 00:00 UTC.
SELECT *, poll_timestamp >= 1727049600 AS polled_recently,
       date_updated >= TIMESTAMPTZ '2024-09-22 00:00:00+00' AS updated_recently
FROM sample_history
WHERE poll_timestamp >= 1727049600 OR date_updated >= TIMESTAMPTZ '2024-09-22 00:00:00+00'
