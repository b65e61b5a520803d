"""Helpers for building small test tables and comparing results. All transactions are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.csv_fields import EXPORT_FIELDS
from tillroll.plans.sizing import BROADCAST_LIMIT_KEY, SORT_TASK_LIMIT_KEY
from tillroll.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)
HEADER = ",".join(EXPORT_FIELDS)

# Lower every size threshold so that small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_KEY: -1,
    SORT_TASK_LIMIT_KEY: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def txn(txn_id: int, **changes) -> dict:
    """Build a transaction with default values, overridden by `changes`."""
    return {
        "txn_id": txn_id,
        "txn_time": NOON,
        "client_id": 1,
        "card_id": 1,
        "amount": "$1.00",
        "use_chip": "Chip Transaction",
        "merchant_id": 1,
        "merchant_city": "Alton",
        "merchant_state": "CA",
        "zip": "01234",
        "mcc": "5812",
        "error_text": None,
        "posted_at": NOON,
    } | changes


def make_correction(
    change_id: int, txn_id: int, day: int, kind: str = "upsert", **changes
) -> dict:
    """Build a correction record dated the given `day` of April 2024."""
    fields = {"txn_id": txn_id} if kind == "void" else txn(txn_id, **changes)
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2024, 4, day),
        "change_type": kind,
    }
    return fields | metadata


def csv_line(txn_id: int, **changes) -> str:
    """Format a `txn` record as a CSV export line. Values are written as is, without quoting."""
    row = txn(txn_id, **changes)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in EXPORT_FIELDS
    )


def write_export(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return path


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def transactions(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, SCHEMAS["card_transactions"], rows)


def write_rows(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[table], rows), path)


def write_tables(data_dir: Path, **rows: Iterable[Mapping | Sequence]) -> Path:
    """Write every table to `data_dir` as Parquet. Tables omitted from `rows` are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return data_dir


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
    return connection


def evaluate_column_function(
    spark: SparkSession, function, texts: Sequence[str | None]
) -> dict:
    """Map each of `texts` to the column function's result, using codegen as a real job would."""
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(df.select("text", function(df["text"])).collect())


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    got, want = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    if len(got) == len(want):
        got = [
            tuple(map(_snap_to_expected, *pair)) for pair in zip(got, want, strict=True)
        ]
    assert got == want


def _sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(0,) if value is None else (1, value) for value in non_float_values]


def _snap_to_expected(value, wanted):
    both_floats = isinstance(value, float) and isinstance(wanted, float)
    return (
        wanted if both_floats and math.isclose(value, wanted, abs_tol=1e-12) else value
    )
