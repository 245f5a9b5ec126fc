"""Test helpers for building small inputs and comparing results."""

import io
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.text import STOP_WORDS
from feedmill.schemas import TABLES
from feedmill.session import default_settings
from feedmill.sources.tables import stream_inbox

MONDAY = datetime(2024, 3, 4)


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` is DDL or a table name."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(TABLES.get(schema, schema))
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return in_order(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def in_order(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (
        1,
        [_sort_key(element) for element in value] if isinstance(value, list) else value,
    )


class FileStreamSource:
    """A streaming input directory to which a test adds a table's rows, one Parquet file at a time."""

    def __init__(self, folder, table_name):
        self._folder = (folder / f"inbox-{table_name}").create()
        self._table = table_name
        self._numbers = count()
        self.path = self._folder.path

    def land(self, rows):
        staging_path = Path(self.path, "_landing")
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{next(self._numbers)}.parquet"))
        return self.stream()

    def stream(self):
        return stream_inbox(self._folder.spark, self.path, self._table)


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's output was written."""
    for commits_dir in Path(checkpoint.path).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def reference_tokenize(text):
    """Tokenize one text with a pure Python implementation of the default word rule."""
    tokens = (
        token.lower()
        for token in (text or "").split(" ")
        if re.fullmatch(r"\w+", token, re.ASCII)
    )
    return [word for word in tokens if word not in STOP_WORDS]


def reference_top_words(texts, k=15):
    counts = Counter(word for text in texts for word in reference_tokenize(text))
    top_k = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    return [(rank, *entry) for rank, entry in enumerate(top_k, 1)]


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` defaults. Underscores in keyword names map to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": str(value)
        for name, value in values.items()
    }
    with default_settings(spark, overrides):
        yield


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _schema_signature(actual) == _schema_signature(expected)
    actual_rows, expected_rows = (
        in_order(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, *pair))
    ]
    assert differences[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _schema_signature(table):
    return [
        (field.name, re.sub(r"<\w*: | not null", "", str(field.type)))
        for field in table.schema
    ]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
