"""Small corpora and helpers for the text operator tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_sorted

SYLLABLES = "ba co di fu ge ha ji ko lu me no pi qua re si tu ve wo".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS \n",
    "it's, they'll.\n\n\nO'Neil's 3.14,15 ...",
    "no break  space   em　wide \x1c\x85 next",
    "ΟΔΟΣ İstanbul J̌ é ́ ﬁne ① Ｗide ㍿",
    "日本語のテキスト 한국어 текст \U0001f600\U0001f9ec \x00 nul",
    "a▁b ▁ c▁ <s> </s> <unk> <0x41> <|endoftext|>, <|ENDOFTEXT|>",
    "same same",
    "same same",
    "x" * 5000,
    random_text(1, 60_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with the columns an operator creates."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def load_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_matches_sql(actual_df: DataFrame, sql: str, **tables: pa.Table) -> None:
    """Assert that ``actual_df`` matches the DuckDB result on the columns that ``sql`` returns."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        assert_same_rows(
            collect_sorted(actual_df.select(*expected.columns)), expected.fetchall()
        )
