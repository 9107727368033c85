"""End-to-end tests of the five pipeline stages on sample documents with injected test cases."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from funnelboard.llm.corpus import read_table
from funnelboard.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenizer_path, with_conflicting_columns


def test_each_stage_handles_its_injected_case(spark, sample_dir) -> None:
    sample = read_table(spark, sample_dir, "documents")
    high_quality = sample.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    first, second = (
        high_quality.filter("n_chars BETWEEN 3000 AND 6000").orderBy("doc_id").take(2)
    )
    # The junk text and the email address are synthetic.
    injected = {
        -1: first.text,
        -2: f"{second.text} Mail jo@mail.example.com now.",
        5001: "12345 67890",
        5002: first.text.upper().replace(" ", "!! "),
        5003: first.text + " One more line.",
        **{6000 + index: text for index, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-1, first.text)]
    ]
    docs = with_conflicting_columns(
        sample.union(spark.createDataFrame(rows, sample.schema)),
        "score kept accepted row features",
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir), name)
        results[name] = docs.collect()
        assert name == "packing" or (
            docs.dtypes == input_dtypes
            and {row.score for row in results[name]} == {"clash"}
        )

    def remaining_injected_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id
            for row in results[stage_name]
            if row.doc_id < 0 or 5000 < row.doc_id < 6003
        )

    assert remaining_injected_ids("language_id") == [-2, -1, -1, 5002, 5003]
    assert remaining_injected_ids("quality_classifier") == [-2, -1, -1, 5003]
    assert (
        remaining_injected_ids("jaccard_dedup")
        == remaining_injected_ids("pii_masking")
        == [-2, -1]
    )
    assert (
        len(
            {row.doc_id for row in high_quality.collect()}
            - {row.doc_id for row in results["quality_classifier"]}
        )
        <= 5
    )
    masked = next(row for row in results["pii_masking"] if row.doc_id == -2)
    assert masked.text.endswith("Mail [EMAIL] now.") and masked.n_chars == len(
        masked.text
    )
    assert {row.doc_id for row in results["packing"]} == {
        row.doc_id for row in results["pii_masking"]
    }


def test_written_sequences_contain_exactly_the_masked_text_tokens(
    spark, sample_dir, tmp_path
) -> None:
    pieces = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    masked = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(tmp_path / "pii_masking").to_pylist()
    }
    sequence_rows = pq.read_table(tmp_path / "sequences").to_pylist()
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in sequence_rows
    }

    reconstructed = {doc_id: [] for doc_id in masked}
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert ids.tobytes() == piece.ids
        reconstructed[piece.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in masked.items()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))
    assert max(map(len, sequences.values())) == 2048 and any(
        "[EMAIL]" in text for text in masked.values()
    )


def test_filters_keep_all_rows_without_usable_training_labels(
    spark, sample_dir, tmp_path
) -> None:
    docs = read_table(spark, sample_dir, "documents").withColumn(
        "lang", lit(None).cast("string")
    )
    read_table(spark, sample_dir, "labels").withColumn("quality", lit(0)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, str(tmp_path)).count() == docs.count()


def test_empty_input_produces_no_sequences(spark, sample_dir, tmp_path) -> None:
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).filter(lit(False)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
