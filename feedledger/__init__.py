"""feedledger: Spark jobs for regularly republished measurement feeds.

Validate landed CSV snapshots, resolve US/Pacific update times exactly, store each sample key
once in an append-only history (first write wins), and report the latest value and change of
watched series as a table or a text digest.
"""
