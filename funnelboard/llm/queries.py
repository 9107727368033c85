"""Entry points that run each corpus operator on a full stored table with production settings.

``data_dir`` contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Large outputs are reported as
digests so that runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from funnelboard.llm import (
    bpe,
    fertility,
    packing,
    pieces,
    ranking,
    simhash,
    token_counts,
    warc,
)
from funnelboard.llm.corpus import held_out, read_table
from funnelboard.llm.digests import compute_group_digests
from funnelboard.llm.jaccard import JaccardJoin
from funnelboard.llm.language import LanguageModel
from funnelboard.llm.pii import PiiDetector
from funnelboard.llm.pii_rules import DETERMINISTIC_KINDS
from funnelboard.llm.repair import repair_conversations
from funnelboard.llm.trie import build_trie
from funnelboard.llm.vocabularies import Vocabulary
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize, new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
DOCUMENT_END_ID = 0


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the record metadata for each page."""
    archive_dir = archive_dir or new_scratch_path(spark, "warc")
    warc.resolve_readable_uri(spark, archive_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).selectExpr(
        "record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS original",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = responses.selectExpr(
        "record_id AS original", "payload_bytes", "payload_digest"
    )
    revisited_payloads = materialize(
        payloads.join(revisits.select("original").distinct(), "original").distinct(),
        "revisited",
    )
    return responses.unionByName(
        lookup_join(revisits, revisited_payloads, ["original"], "left")
    ).select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(col("original")).alias("refers_to"),
    )


def get_chunks_with_checksums(
    docs: DataFrame, vocabulary: str = WORD_VOCABULARY
) -> DataFrame:
    """Split documents into chunks for packing and add ``ids_crc32``, a checksum of each chunk's ``ids``."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.read(docs.sparkSession, vocabulary), DOCUMENT_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, vocabulary: str = WORD_VOCABULARY
) -> DataFrame:
    """Assign document chunks to as few 2048-token sequences as the packing patterns allow."""
    return packing.pack_pieces(
        get_chunks_with_checksums(
            read_table(spark, data_dir, "documents"), vocabulary
        ).drop("ids")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 3, percent: int = 90
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingle sets (by default, 90% on three-word shingles)."""
    return (
        JaccardJoin(width, percent)
        .groups(read_table(spark, data_dir, "documents"))
        .members
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the deterministic PII spans, plus all spans serialized as text."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    detections = PiiDetector.fit(docs).find(docs)
    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETERMINISTIC_KINDS
        ),
        sha2(serialize_spans(filter_spans(*DETERMINISTIC_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def fertility_verdicts(
    spark: SparkSession,
    data_dir: str,
    vocabularies: Sequence[str] = (PIECE_VOCABULARY, MULTILINGUAL_VOCABULARY),
) -> DataFrame:
    """Return each document's word counts, tokenizer fertility, and results of the rule and fertility band checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = fertility.compute_text_metrics(
        docs, [Vocabulary.read(spark, path) for path in vocabularies]
    )
    metrics = materialize(metrics.drop("text"), "measures")
    return fertility.apply_bands(metrics, fertility.fit_bands(metrics)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "script",
            "chars_per_token",
            "byte_share",
            "token_entropy",
            "out_of_band",
            "band",
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its confidence score, and whether the prediction is accepted."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Count tokens per paragraph. A token that spans a boundary counts toward the paragraph it overlaps most."""
    docs = read_table(spark, data_dir, "documents")
    vocab = Vocabulary.read(spark, vocabulary)
    return token_counts.count_section_tokens(
        docs, vocab, ending=token_counts.PARAGRAPH_END
    ).drop("name")


def piece_round_trips(
    spark: SparkSession, data_dir: str, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Return digests of each document's SentencePiece token IDs, decoded text, and token byte offsets."""
    return pieces.encode_and_decode_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary.read(spark, vocabulary)
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {pieces.PACKED_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "sha2(boundaries, 256) AS boundaries_sha256",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, radius: int = simhash.NEAR_DUPLICATE_RADIUS
) -> DataFrame:
    """Return each document's SimHash fingerprint and the count of others within Hamming distance ``radius``."""
    fingerprints = materialize(
        simhash.fingerprints(read_table(spark, data_dir, "documents")), "fingerprints"
    )
    return simhash.HammingSearch(radius, blocks=radius + 2).annotate(fingerprints)


def fit_quality_ranker(
    features_df: DataFrame, labels: DataFrame
) -> tuple[ranking.Ranker, float]:
    """Fit a ranker and its threshold using the labels of documents in ``features_df`` that are not held out."""
    labels = (
        labels.filter(~held_out())
        .select("doc_id", "quality")
        .join(features_df, "doc_id", "left_semi")
    )
    labels = materialize(labels, "labels")
    ranker = ranking.Ranker.fit(features_df, ranking.build_preference_pairs(labels))
    return ranker, ranker.threshold(
        features_df, ranker.best_quantile(features_df, labels)
    )


def materialize_features(docs: DataFrame) -> DataFrame:
    """Materialize the quality ``features`` for each ``doc_id`` so that later passes do not recompute them."""
    return materialize(
        ranking.with_features(docs).select("doc_id", "features"), "features"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and whether it meets the pass threshold."""
    features_df = materialize_features(read_table(spark, data_dir, "documents"))
    ranker, threshold = fit_quality_ranker(
        features_df, read_table(spark, data_dir, "labels")
    )
    scored_df = ranker.judge(features_df, threshold)
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def byte_pair_round_trips(
    spark: SparkSession, data_dir: str, vocabulary: str = WORD_VOCABULARY
) -> DataFrame:
    """Return digests of each document's BPE token IDs (as space-separated decimals) and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), Vocabulary.read(spark, vocabulary)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def build_repair_reports(turns: DataFrame) -> DataFrame:
    """Return each conversation's repair report with a digest of its repaired turns as ``role:text`` lines."""
    chunks = repair_conversations(turns).passages
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    single_chunk_reports = chunks.filter("whole").select(
        "conv_id", "report", sha2(array_join(lines, "\n"), 256).alias("sha256")
    )
    multi_chunk_df = chunks.filter("NOT whole")
    reports = (
        multi_chunk_df.filter("report IS NOT NULL")
        .select("conv_id", "report")
        .hint("merge")
    )
    multi_chunk_reports = reports.join(
        compute_group_digests(multi_chunk_df, "conv_id", "passage", lines, "\n"),
        "conv_id",
    )
    return single_chunk_reports.unionByName(multi_chunk_reports).selectExpr(
        "conv_id", "report.*", "sha256 AS repaired_sha256"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's fault counts and the minimum-cost edits that make its roles alternate."""
    return build_repair_reports(read_table(spark, data_dir, "conversations"))


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after repair."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each trie node with a digest of the comma-separated IDs of the conversations that end there."""
    trie = build_trie(turns, conversations)
    digests = compute_group_digests(
        trie.ends, "node", "block", col("conv_ids").cast("array<string>"), ","
    )
    ends_sha256 = coalesce("sha256", sha2(lit(""), 256))
    return (
        trie.nodes.join(digests, "node", "left")
        .withColumn("ends_sha256", ends_sha256)
        .drop("node", "sha256")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix with its conversation count and the words saved by prefix sharing in its subtree."""
    return build_trie_report(read_table(spark, data_dir, "conversations"))
