"""Helpers for building small test corpora. All text, including the edge cases, is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

SYLLABLES = {
    "en": ["the", "ing", "er", "an", "ou", "sh", "ly", "wa"],
    "de": ["sch", "ung", "ü", "ein", "keit", "tz", "ge", "ß"],
    "es": ["ción", "os", "ñ", "que", "ado", "rr", "í", "la"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 67890",
    "nul\x00 unit\x1f next\x85line no\xa0break",
    "ΟΔΟΣ İstanbul cafe\N{COMBINING ACUTE ACCENT} 日本語のテキスト 😂😂 𝒜",
    "it's 'sx ''ll <|endoftext|>after<|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 5000,
    "same line\n" * 300,
]

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"_computed _salt _bucket _parts _item _size _plan _lines _words _text_key _copy".split(),
    *"id count size key pattern bucket path row class_id rank vector label owner".split(),
    "a.b",
    "odd `name",
)


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate deterministic text from random pseudo-words, split into sentences and lines."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    seps = {7: ". ", 15: ".\n"}
    return (
        "".join(make_word() + seps.get(n % 16, " ") for n in range(n_words)).rstrip(
            ". \n"
        )
        + "."
    )


def make_doc(doc_id: int | None, text: str | None, **overrides) -> dict:
    n_chars = None if text is None else len(text)
    defaults = {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": n_chars,
    }
    return defaults | overrides


def make_docs(texts: Iterable[str | None]) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, SCHEMAS["documents"], rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )


def keeps_awkward_columns(row: Row) -> bool:
    return all(row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)


def write_corpus(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row[0]: row for row in df.collect()}


def run_reference_sql(data_dir: Path | str, name: str) -> list[tuple]:
    """Run a packaged SQL query in DuckDB against the `documents` table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    sql_file = files("tillroll.llm") / "sql" / f"{name}.sql"
    return connection.execute(sql_file.read_text("utf-8")).fetchall()
