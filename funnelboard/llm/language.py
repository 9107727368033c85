"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin, Grave, Bojanowski and Mikolov ("Bag of tricks for efficient text classification",
2016). It is trained on a bounded sample of labelled documents, and inference runs map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.operators.skew import lookup_join

UNDETERMINED = "und"
MAX_EXAMPLES = 2000
# At least as likely as all other languages combined. A higher threshold would reject valid texts with foreign quotes.
MIN_CONFIDENCE = 0.5
# Softmax is overconfident on unseen languages, but few of their subwords occur in the training data. A text's
# subword coverage must reach this margin times a low quantile of the coverage of its language's calibration examples.
COVERAGE_QUANTILE = 0.05
COVERAGE_MARGIN = 0.8
# Default coverage threshold for languages with no calibration examples.
MIN_SUBWORD_COVERAGE = 0.5

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4
EMBEDDING_DIM = 12

_EPOCHS = 3
_MIN_STEPS = 10_000
_LEARNING_RATE = 1.5
# Each example is augmented with excerpts of these lengths, so that the model is also calibrated for short texts.
_EXCERPT_WORDS = (2, 8, 32)
_CALIBRATE_EVERY = 5
_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


class SubwordBag(NamedTuple):
    """The distinct hash buckets of a text's subwords, with their counts."""

    buckets: np.ndarray
    counts: np.ndarray

    def weights(self) -> np.ndarray:
        """Return normalised bucket weights. Square-root scaling stops a heavily repeated word from dominating."""
        sqrt_counts = np.sqrt(self.counts, dtype=np.float32)
        return sqrt_counts / sqrt_counts.sum()


def subword_bag(text: str) -> SubwordBag:
    """Hash and count the character n-grams of each lowercased run of letters, padded with a space on both sides."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _IS_LETTER[code_points]
    code_points = np.where(is_letter, code_points, _SPACE)
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[offset:-1]
    buckets, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS), return_counts=True
    )
    return SubwordBag(buckets.astype(np.int32), counts.astype(np.int32))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: The class labels, in sorted order.
        embeddings: One vector per bucket; zero for buckets not seen in training.
        output: The softmax layer, one column per language.
        min_familiar: Per language, the minimum fraction of a text's subwords that must have been seen in training.
        scale, exponent: Calibration parameters. Logits are multiplied by ``scale`` times the number of distinct
            subwords to the power of ``exponent``, because an average over more subwords is more reliable.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    min_familiar: Sequence[float]
    scale: float = 1.0
    exponent: float = 0.0

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, stratified by language.

        Documents are sampled by a hash of ``doc_id``, and one fifth are held out for calibration. Rows with a null
        id, a null language or no letters are ignored.
        """
        examples = list(_sample_training_examples(docs, max_examples))
        languages = sorted({language for language, _ in examples})
        training, calibration = [], []
        for label, language in enumerate(languages):
            language_examples = (
                bags
                for example_language, bags in examples
                if example_language == language
            )
            for index, bags in enumerate(language_examples, 1):
                (training if index % _CALIBRATE_EVERY else calibration).extend(
                    (bag, label) for bag in bags
                )
        model = cls(
            languages,
            *_train_sgd(training, len(languages)),
            [MIN_SUBWORD_COVERAGE] * len(languages),
        )
        return model._calibrated(calibration) if calibration else model

    def predict(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and an ``accepted`` flag.

        A text is rejected if its score is below ``min_confidence`` or its subword coverage is too low. The
        prediction is ``und`` with a score of 0 if the text is null or has no letters, or the model has no languages.
        Ties are broken alphabetically. Each row is classified independently on its full text, regardless of length.
        Empty input gives empty output, and existing columns with the same names as the new ones are overwritten.
        """

        def predict_language(text: str) -> tuple[str, float, bool]:
            bag = subword_bag(text)
            if not len(bag.buckets) or not self.languages:
                return UNDETERMINED, 0.0, False
            weights = bag.weights()
            vectors = self.embeddings.take(bag.buckets, axis=0)
            probabilities = _softmax(
                weights
                @ vectors
                @ self.output
                * self.scale
                * len(weights) ** self.exponent
            )
            label = probabilities.argmax()
            score = float(probabilities.max())
            meets_coverage = (
                _compute_subword_coverage(weights, vectors) >= self.min_familiar[label]
            )
            return (
                self.languages[label],
                score,
                score >= min_confidence and meets_coverage,
            )

        return with_udf_columns(
            docs,
            predict_language,
            "lang_pred string, score double, accepted boolean",
            sanitize_text(),
        )

    def _calibrated(self, examples: list[tuple[SubwordBag, int]]) -> LanguageModel:
        """Return a copy with the maximum-likelihood scale and exponent, and coverage thresholds, from held-out data."""
        logits = np.array(
            [
                bag.weights() @ self.embeddings[bag.buckets] @ self.output
                for bag, _ in examples
            ]
        )
        subword_counts = np.array([[len(bag.buckets)] for bag, _ in examples])
        label_indices = np.arange(len(examples)), [label for _, label in examples]

        def compute_log_loss(params: tuple[float, float]) -> float:
            return -np.log(
                _softmax(logits * params[0] * subword_counts ** params[1])[
                    label_indices
                ]
                + 1e-4
            ).sum()

        scale, exponent = min(
            product(np.geomspace(0.05, 4, 20), (0, 0.125, 0.25, 0.375, 0.5)),
            key=compute_log_loss,
        )
        coverages_by_label = [[] for _ in self.languages]
        for bag, label in examples:
            coverages_by_label[label].append(
                _compute_subword_coverage(bag.weights(), self.embeddings[bag.buckets])
            )
        coverage_thresholds = [
            (
                COVERAGE_MARGIN * float(np.quantile(coverages, COVERAGE_QUANTILE))
                if coverages
                else MIN_SUBWORD_COVERAGE
            )
            for coverages in coverages_by_label
        ]
        return replace(
            self,
            min_familiar=coverage_thresholds,
            scale=float(scale),
            exponent=exponent,
        )


def _sample_training_examples(
    docs: DataFrame, max_examples: int
) -> Iterator[tuple[str, list[SubwordBag]]]:
    """Yield each sampled document's language with the subword bags of its full text and excerpts."""
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    with_counts = lookup_join(
        labelled.drop("text"), labelled.groupBy("lang").count(), ["lang"]
    )
    # Order by expected rank within each language, so that languages are sampled equally until they run out of rows.
    expected_rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * col("count")
    sampled_ids = (
        with_counts.orderBy(expected_rank, "doc_id")
        .limit(max_examples)
        .select("doc_id")
    )

    def extract_features(text: str) -> tuple[list[SubwordBag]]:
        words = text.split()
        starts = np.random.default_rng(len(text)).integers(
            len(words) or 1, size=len(_EXCERPT_WORDS)
        )
        excerpts = (
            " ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORDS)
        )
        return (
            [bag for bag in map(subword_bag, [text, *excerpts]) if len(bag.buckets)],
        )

    sample = labelled.join(broadcast(sampled_ids), "doc_id", "left_semi")
    sample = (
        sample.groupBy("doc_id")
        .agg(F.max(struct("text", "lang")).alias("row"))
        .select("doc_id", "row.*")
    )
    bags = "bags array<struct<buckets: array<int>, counts: array<int>>>"
    table = (
        with_udf_columns(sample, extract_features, bags, sanitize_text())
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    for language, bags in zip(table["lang"].to_pylist(), table["bags"]):
        if len(bags):
            yield language, [
                SubwordBag(
                    *(bag[name].values.to_numpy() for name in SubwordBag._fields)
                )
                for bag in bags
            ]


def _train_sgd(
    examples: list[tuple[SubwordBag, int]], num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.standard_normal((EMBEDDING_DIM, num_classes), np.float32)
    training_data = [(bag.buckets, bag.weights(), label) for bag, label in examples]
    epochs = max(_EPOCHS, _MIN_STEPS // len(training_data)) if training_data else 0
    order = [
        index for _ in range(epochs) for index in rng.permutation(len(training_data))
    ]
    for step, index in enumerate(order):
        buckets, weights, label = training_data[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = vectors - weights[:, None] * (output @ error)
        output -= hidden[:, None] * error / EMBEDDING_DIM
    return embeddings, output


def _compute_subword_coverage(weights: np.ndarray, vectors: np.ndarray) -> float:
    return float(weights @ (vectors[:, 0] != 0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
