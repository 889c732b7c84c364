"""Each query with a DuckDB statement of its result must return exactly that result."""

from pathlib import Path

import pytest

from compare import duckdb_rows, spark_rows
from feedledger.plans import table_jobs

SQL_DIR = Path(table_jobs.__file__).resolve().parent / "sql"
TABLES = ["feed_files", "feed_records", "sample_history", "watch_counties", "watch_pathogens", "events"]
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    folder = str(data_root / scale)
    expected_columns, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), folder, TABLES)
    columns, actual = spark_rows(getattr(table_jobs, name)(spark, folder))
    assert columns == expected_columns
    assert len(actual) == len(expected)
    assert actual == expected
