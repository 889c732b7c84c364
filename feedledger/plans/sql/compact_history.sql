-- The stored history as it is.
SELECT * FROM sample_history
