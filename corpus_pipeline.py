"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the previous stage's full output. All but the last preserve
their input columns, regardless of name; the last reads only ``doc_id`` and ``text``. No stage truncates
long texts. Empty input produces empty output, and each stage documents its own edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from funnelboard.llm.corpus import held_out, read_table
from funnelboard.llm.jaccard import JaccardJoin
from funnelboard.llm.language import LanguageModel
from funnelboard.llm.packing import assemble_sequences, pack_pieces
from funnelboard.llm.pii import PiiDetector
from funnelboard.llm.queries import (
    get_chunks_with_checksums,
    fit_quality_ranker,
    materialize_features,
)
from funnelboard.llm.ranking import with_features
from funnelboard.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified confidently, including those with no text or letters.

    A null ``lang`` or ``doc_id`` only excludes a row from training. If the training set has no languages, all rows
    are kept. Duplicate rows get the same result, and a tie between languages is accepted or rejected on its score.
    """
    model = LanguageModel.fit(docs.filter(~held_out()))
    if not model.languages:
        return docs
    return model.predict(_pack_row(docs, "text")).filter("accepted").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents ranked below the quantile threshold that best fits the ``labels`` table.

    Null text is treated as empty, and tied documents get the same result. Ranking requires both good and bad
    labelled documents; if either class is missing, all rows are kept.
    """
    ranker, threshold = fit_quality_ranker(
        materialize_features(docs), read_table(spark, data_dir, "labels")
    )
    # Recomputing the features is cheaper than shuffling the texts to join them with the materialized features.
    return (
        ranker.judge(with_features(_pack_row(docs, "text")), threshold)
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate ids are reduced to one row. Rows with no id or no words never match other documents and are kept.
    """
    return (
        JaccardJoin(width=5, percent=80)
        .deduplicate(_pack_row(docs, "doc_id", "text"))
        .select("row.*")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with its type name and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return (
        PiiDetector.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids`` and its position in a sequence of at most 2048 tokens.

    The ids are little-endian unsigned 32-bit integers. Null text is treated as empty, and rows are not deduplicated.
    """
    return pack_pieces(get_chunks_with_checksums(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_dedup", drop_near_duplicates),
    ("pii_masking", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks with their token ids.

    Each stage's output is materialized before the next stage reads it, either in shared scratch space or in a new
    subdirectory of ``output_dir`` named after the stage. In ``output_dir``, ``pii_masking`` holds the final documents
    and an additional ``sequences`` dataset has one row per training sequence. Existing output is never overwritten.
    """

    def materialize_stage(df: DataFrame, name: str) -> DataFrame:
        if output_dir is None:
            return materialize(df, name)
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir), name)
    if output_dir is not None:
        materialize_stage(assemble_sequences(docs), "sequences")
    return docs


def _pack_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so that operators cannot overwrite them."""
    return docs.select(*columns, struct("*").alias("row"))
