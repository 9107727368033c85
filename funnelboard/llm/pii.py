"""Detect and redact PII using weak supervision, without hand-labelled examples.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation estimates each labeler's
accuracy from their agreement (Dawid and Skene, 1979), which gives every candidate a probabilistic label. A
classifier is then trained on those labels, with each span's shape and preceding word as additional features.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline_outer, make_valid_utf8

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.logistic import fit_logistic, sigmoid
from funnelboard.llm.pii_rules import (
    CANDIDATE_KINDS,
    LABELERS,
    Candidate,
    Span,
    candidates,
    find_deterministic_spans,
    vote_on_format,
)
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.scratch import materialize

MIN_PROBABILITY = 0.5
# The label model uses every candidate. The classifier trains on this many of the most frequent feature tuples.
MAX_EXAMPLES = 20_000

# Priors for the PII rate and labeler accuracy, and their weight as a pseudo-count of candidates.
_PRIOR_SHARE = 0.3
_PRIOR_ACCURACY = 0.85
_PRIOR_WEIGHT = 20
# Agreement alone cannot distinguish accurate labelers from inaccurate ones, so assume none is worse than chance.
MIN_ACCURACY = 0.5
# With only two labelers, EM cannot tell which is wrong and would downweight both. Anchor on formats and checksums.
MIN_FORMAT_ACCURACY = 0.85
# Clip each kind's class prior so that one reliable vote can accept a candidate, and one with no votes is rejected.
SHARE_LIMITS = (0.2, 0.45)
_EM_STEPS = 50
_PENALTY = 2.0
_HASHED_FEATURES = 256
_KINDS = tuple(CANDIDATE_KINDS)
_CANDIDATE_FEATURES_SCHEMA = (
    "struct<kind: int, votes: array<int>, shape: int, previous: int>"
)
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model that combines labeler votes into PII probabilities.

    Attributes:
        accuracies: The accuracy of non-abstaining votes, per candidate kind and labeler.
        shares: The class prior (fraction of candidates that are PII), per kind.
    """

    accuracies: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model by expectation-maximisation from the count of each pattern of ``votes`` (1, 0 or -1).

        A single vote carries no agreement signal, so accuracies use only patterns with at least two votes.
        """
        min_accuracies = [
            MIN_FORMAT_ACCURACY if labeler is vote_on_format else MIN_ACCURACY
            for labeler in LABELERS
        ]
        has_vote = votes != 0
        voted_counts = np.eye(len(_KINDS))[kinds].T * counts * has_vote.any(axis=1)
        weights = voted_counts * (has_vote.sum(axis=1) > 1)
        model = cls(
            np.full((len(_KINDS), votes.shape[1]), _PRIOR_ACCURACY),
            np.full(len(_KINDS), _PRIOR_SHARE),
        )
        for _ in range(_EM_STEPS):
            posteriors = model.probabilities(kinds, votes)[:, None]
            expected_correct = weights @ (
                posteriors * (votes > 0) + (1 - posteriors) * (votes < 0)
            )
            accuracies = (expected_correct + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (
                weights @ has_vote + _PRIOR_WEIGHT
            )
            class_priors = (
                voted_counts @ posteriors.ravel() + _PRIOR_WEIGHT * _PRIOR_SHARE
            ) / (voted_counts.sum(axis=1) + _PRIOR_WEIGHT)
            model = cls(
                np.maximum(accuracies, min_accuracies), class_priors.clip(*SHARE_LIMITS)
            )
        return model

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each vote pattern."""
        log_likelihood_ratios = (votes * _logit(self.accuracies)[kinds]).sum(axis=1)
        return sigmoid(_logit(self.shares)[kinds] + log_likelihood_ratios)


@dataclass(frozen=True)
class PiiDetector:
    """A fitted label model and the ``coefficients`` of the span classifier trained on its labels."""

    label_model: LabelModel
    coefficients: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiDetector:
        """Train on the candidates in ``docs``. Only feature counts leave the executors, never raw values.

        Synthetic single-vote examples are added for each labeler, so kinds absent from the corpus still get
        reasonable predictions.
        """

        def extract_features(text: str) -> tuple[list[tuple]]:
            return (
                [
                    _extract_candidate_features(candidate)
                    for candidate in candidates(text, find_deterministic_spans(text))
                ],
            )

        doc_features = with_udf_columns(
            docs.select("text"),
            extract_features,
            f"found array<{_CANDIDATE_FEATURES_SCHEMA}>",
            sanitize_text(),
        )
        candidate_features = doc_features.select(inline_outer("found"))
        feature_counts = materialize(
            candidate_features.groupBy(*candidate_features.columns).count().dropna(),
            "candidates",
        )

        vote_patterns = sorted(
            feature_counts.groupBy("kind", "votes")
            .agg(F.sum("count").alias("total"))
            .collect()
        )
        label_model = LabelModel.fit(
            *_extract_kinds_and_votes(vote_patterns),
            np.array([row.total for row in vote_patterns]),
        )

        observed_examples = (
            feature_counts.orderBy(desc("count"), *candidate_features.columns)
            .limit(max_examples)
            .collect()
        )
        single_votes = [
            sign * row
            for row in np.eye(len(LABELERS), dtype=int)
            for sign in (1, 0, -1)
        ]
        synthetic_examples = [
            (kind, votes, None, None, _PRIOR_WEIGHT)
            for kind in range(len(_KINDS))
            for votes in single_votes
        ]
        examples = observed_examples + synthetic_examples
        features = np.array(
            [_build_feature_vector(*example[:-1]) for example in examples]
        )
        targets = label_model.probabilities(*_extract_kinds_and_votes(examples))
        return cls(
            label_model,
            fit_logistic(
                features, targets, np.array([row[-1] for row in examples]), _PENALTY
            ),
        )

    def spans(self, text: str) -> list[tuple[Span, float]]:
        """Return (span, probability) pairs: deterministic spans first, then candidates the classifier accepts."""
        deterministic_spans = find_deterministic_spans(text)
        scored_spans = (
            (
                candidate.span,
                float(
                    sigmoid(
                        _build_feature_vector(*_extract_candidate_features(candidate))
                        @ self.coefficients
                    )
                ),
            )
            for candidate in candidates(text, deterministic_spans)
        )
        return [(span, 1.0) for span in deterministic_spans] + [
            scored for scored in scored_spans if scored[1] >= MIN_PROBABILITY
        ]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of (``kind``, ``start``, ``end``, ``probability``), ordered by kind, then start.

        Offsets are in code points and end-exclusive. Null or empty text has no spans, and text is never truncated.
        Rows are processed independently, so duplicates get the same spans and there is no shuffle. Empty input
        yields empty output, and an existing ``spans`` column is overwritten.
        """

        def find_spans(text: str) -> tuple[list[tuple]]:
            return ([(*span, probability) for span, probability in self.spans(text)],)

        return with_udf_columns(docs, find_spans, _SPANS_SCHEMA, sanitize_text())

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a tag for its kind, such as ``[EMAIL]``. Null text stays null.

        Overlapping spans are merged and tagged with the kind of the earliest span, with ties going to the longest.
        """

        def redact_text(text: str | None) -> tuple[str | None]:
            if text is None:
                return (None,)
            parts, cursor = [], 0
            for span in sorted(
                (span for span, _ in self.spans(text)),
                key=lambda span: (span.start, -span.end),
            ):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
                cursor = max(cursor, span.end)
            return ("".join(parts) + text[cursor:],)

        return with_udf_columns(
            docs, redact_text, "text string", make_valid_utf8(col("text"))
        )


def _extract_candidate_features(
    candidate: Candidate,
) -> tuple[int, list[int], int, int]:
    """Return a candidate's model inputs: its kind, labeler votes, and hashes of its shape and preceding word."""
    kind = candidate.span.kind
    shape = re.sub(
        r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", candidate.value))
    )[:8]
    buckets = (
        zlib.crc32(f"{kind} {value}".encode()) % _HASHED_FEATURES
        for value in (shape, candidate.before[-1:])
    )
    return _KINDS.index(kind), [labeler(candidate) for labeler in LABELERS], *buckets


def _build_feature_vector(
    kind: int,
    votes: list[int],
    shape_bucket: int | None,
    previous_word_bucket: int | None,
) -> np.ndarray:
    kind_features = np.zeros((len(_KINDS), 1 + len(LABELERS)))
    hashed_features = np.zeros(_HASHED_FEATURES)
    kind_features[kind] = 1, *votes
    hashed_features[
        [
            bucket
            for bucket in (shape_bucket, previous_word_bucket)
            if bucket is not None
        ]
    ] = 0.5
    return np.concatenate([kind_features.ravel(), hashed_features])


def _extract_kinds_and_votes(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row[0] for row in rows], int), np.array(
        [row[1] for row in rows]
    ).reshape(-1, len(LABELERS))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
