"""Document quality scoring learned from pairwise preferences (Bradley and Terry, 1952).

The probability that one document is preferred to another is the logistic function of the difference between their
strengths, where strength is linear in the text features. Preferences determine only a relative order, so the
filtering threshold is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from funnelboard.llm.logistic import fit_logistic
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.scratch import materialize

MAX_EXAMPLES = 5000
PAIRS_PER_EXAMPLE = 4
MAX_PAIRS = 2 * PAIRS_PER_EXAMPLE * MAX_EXAMPLES
# Score assigned to a document whose strength equals the threshold.
PASS_THRESHOLD = 0.7

_REG_PARAM = 1e-4
# Strengths are clipped and binned to bound the size of the histogram.
_BINS_PER_UNIT = 64
_MAX_STRENGTH = 256
_BYTE_CLASSES = (
    *map(
        str.encode,
        (string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\r\n"),
    ),
    *(
        b".",
        b",;:",
        b"!?",
        b"|",
        b"#$%&*+<=>@\\^_~",
        b"\"'()[]{}`",
        b"-/",
        bytes(range(128, 256)),
    ),
)
_CLASS_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return a feature vector of character class frequencies, word and line lengths, and repetition ratios."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    char_class_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CLASS_OF_BYTE
        / max(len(text), 1)
    )
    ratios = [
        *char_class_ratios,
        np.count_nonzero(word_lengths <= 3) / n_words,
        np.count_nonzero(word_lengths > 20) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]
    length_stats = [len(words), word_lengths.sum() / n_words, len(words) / n_lines]
    return np.concatenate([ratios, np.log1p(length_stats)]).astype(np.float32)


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from the full, untruncated text. Null text is treated as empty."""
    text = coalesce(col("text"), lit("")).cast("binary")
    return with_udf_columns(
        docs,
        lambda content: (extract_text_features(content),),
        "features array<float>",
        text,
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Build (``winner``, ``loser``) pairs from documents with ``quality`` 1 and 0, using up to ``max_examples`` each.

    Examples are sampled by a hash of ``doc_id``, and each is paired round-robin with ``PAIRS_PER_EXAMPLE`` examples
    of the other class. Null labels and duplicate rows are ignored. The result is empty if either class is missing.
    """
    sample_order = [xxhash64("doc_id"), col("doc_id")]

    def sample_examples(quality: int, id_alias: str) -> DataFrame:
        ids = (
            labels.filter(col("quality") == quality)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        row_index = (
            row_number().over(Window.partitionBy(lit(0)).orderBy(*sample_order)) - 1
        )
        return (
            ids.orderBy(*sample_order)
            .limit(max_examples)
            .select(col("doc_id").alias(id_alias), row_index.alias("seat"))
        )

    def pair_round_robin(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        indices_expr = f"transform(sequence(1, {PAIRS_PER_EXAMPLE}), turn -> (seat * {PAIRS_PER_EXAMPLE} + turn) % {right_df.count() or 1})"
        return left_df.withColumn("seat", explode(expr(indices_expr))).join(
            right_df, "seat"
        )

    winners = sample_examples(1, "winner")
    losers = sample_examples(0, "loser")
    return (
        pair_round_robin(winners, losers)
        .unionByName(pair_round_robin(losers, winners))
        .select("winner", "loser")
    )


@dataclass(frozen=True)
class Ranker:
    """Linear model that maps ``features`` to a Bradley-Terry strength."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, features_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
    ) -> Ranker:
        """Minimize logistic loss on the feature differences of up to ``max_pairs`` (``winner``, ``loser``) pairs.

        Pairs that reference an unknown document are ignored. With no pairs, all documents get the same strength.
        """
        sample = (
            preferences.select("winner", "loser")
            .orderBy(xxhash64("winner", "loser"))
            .limit(max_pairs)
        )
        sample = materialize(sample, "preferences")
        sampled_ids = broadcast(
            sample.select(explode(array("winner", "loser")).alias("doc_id"))
        )
        features_by_id = dict(
            features_df.join(sampled_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("features"))
            .collect()
        )
        valid_pairs = sorted(
            pair for pair in sample.collect() if features_by_id.keys() >= set(pair)
        )
        differences = np.array(
            [
                np.subtract(features_by_id[winner], features_by_id[loser])
                for winner, loser in valid_pairs
            ]
        )
        differences = differences.reshape(-1, len(extract_text_features(b"")))

        n_pairs = len(differences)
        scale = np.sqrt((differences**2).sum(axis=0) / max(n_pairs, 1)) + 0.01
        coefficients = fit_logistic(
            differences / scale,
            np.ones(n_pairs),
            np.ones(n_pairs),
            max(_REG_PARAM * n_pairs, 1),
        )
        return cls(tuple((coefficients / scale).tolist()))

    def strength(self) -> Column:
        """Return each row's strength, the dot product of its ``features`` and the weights."""
        return expr(
            " + ".join(
                f"features[{i}] * {weight!r}D" for i, weight in enumerate(self.weights)
            )
        )

    def threshold(self, features_df: DataFrame, quantile: float) -> float:
        """Return the strength threshold at the given ``quantile``, as closely as ties allow.

        The threshold is computed from a histogram of all rows and placed midway between the adjacent non-empty bins.
        """
        bins, counts = _histogram(self._steps(features_df), count("*"))
        return _threshold_at(
            bins, np.abs(_cumulative_counts(counts) - quantile * counts.sum()).argmin()
        )

    def best_quantile(self, features_df: DataFrame, labels: DataFrame) -> float:
        """Return the quantile of all rows that minimizes classification errors against the ``quality`` labels.

        Ties are broken by the widest strength margin. Returns 0 unless the rows include both positive and
        negative labels, since there is otherwise nothing to separate.
        """
        doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        agg_exprs = (
            count("*"),
            count_if(col("quality") == 1),
            count_if(col("quality") == 0),
        )
        bins, counts, positives, negatives = _histogram(
            self._steps(features_df).join(doc_labels, "doc_id", "left"), *agg_exprs
        )
        if not (positives.any() and negatives.any()):
            return 0.0
        errors = (
            _cumulative_counts(positives)
            + negatives.sum()
            - _cumulative_counts(negatives)
        )
        margins = np.concatenate([[0], np.diff(bins), [0]])
        return float(
            _cumulative_counts(counts)[np.lexsort((-margins, errors))[0]] / counts.sum()
        )

    def judge(self, features_df: DataFrame, threshold: float) -> DataFrame:
        """Add a ``score`` from 0 to 1, calibrated to equal ``PASS_THRESHOLD`` at ``threshold``, and a ``kept`` flag.

        Rows are scored independently, so duplicates and ties get the same result, and empty input gives empty
        output. Existing ``score`` and ``kept`` columns are overwritten.
        """
        logit = (
            self.strength()
            - threshold
            + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
        )
        score = 1 / (1 + exp(-logit))
        return features_df.withColumns(
            {"score": score, "kept": score >= PASS_THRESHOLD}
        )

    def _steps(self, features_df: DataFrame) -> DataFrame:
        clipped_strength = greatest(
            least(self.strength(), lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH)
        )
        return features_df.select(
            "doc_id", floor(clipped_strength * _BINS_PER_UNIT).alias("step")
        )


def _histogram(binned_df: DataFrame, *agg_exprs: Column) -> np.ndarray:
    """Return the sorted non-empty strength bins, followed by one row of per-bin values for each aggregate."""
    rows = binned_df.groupBy("step").agg(*agg_exprs).collect()
    return np.array(sorted(rows), np.int64).reshape(-1, 1 + len(agg_exprs)).T


def _cumulative_counts(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative count at each split point: before the first bin, between bins, and after the last."""
    return np.concatenate([[0], counts.cumsum()])


def _threshold_at(bins: np.ndarray, split_index: int) -> float:
    if not len(bins):
        return 0.0
    padded_bins = [bins[0] - _BINS_PER_UNIT, *bins, bins[-1] + _BINS_PER_UNIT]
    return (
        float(padded_bins[split_index] + 1 + padded_bins[split_index + 1])
        / 2
        / _BINS_PER_UNIT
    )
