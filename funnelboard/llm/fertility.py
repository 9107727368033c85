"""Text quality filters: fixed rules on words and lines, plus bands (accepted ranges) on tokenizer fertility metrics.

Public tokenizers are trained for ordinary prose. Low-quality text produces far more or far fewer tokens per
character, triggers byte fallback, or repeats a few tokens throughout. Typical values vary by language, so each band
is set around the median of the corpus's own documents in that language or script.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    percentile,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
)

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.llm.vocabularies import Encoder, Vocabulary
from funnelboard.operators.skew import lookup_join
from funnelboard.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Minimum number of documents passing the fixed rules for a language or script to get its own bands.
MIN_BAND_DOCUMENTS = 20
# A band extends this many interquartile ranges on either side of the median.
BAND_IQR_MULTIPLIER = 3.5
# Default (low, high) bands for scripts with too few documents to fit their own. They are wide enough for prose in
# any script, unless a vocabulary encodes it almost entirely as byte tokens.
FALLBACK_BANDS = {
    "chars_per_token": (0.3, 7.0),
    "byte_share": (0.0, 0.95),
    "token_entropy": (0.45, 1.0),
}

SCRIPTS = "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Tamil Thai Georgian Hangul Han".split()
OTHER_SCRIPT = "Other"

_SYMBOLS = b"#*$%&|<>"
# Entropy grows with text length, so it is computed over windows of about this many tokens.
_ENTROPY_WINDOW_TOKENS = 128


class _BandMargins(NamedTuple):
    """Minimum margins below and above the median, so a band does not collapse when most documents are duplicates."""

    below: str
    above: str


_METRIC_MARGINS = {
    "chars_per_token": _BandMargins("0.2 * median", "0.35 * median"),
    "byte_share": _BandMargins("1", "0.05"),
    "token_entropy": _BandMargins("0.07", "1"),
}
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    + ", ".join(f"{name} array<double>" for name in _METRIC_MARGINS)
)


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add quality metrics computed over each full text, without truncation. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``base_failed``: there are fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` are repeats.
    - ``script``: the most common script among the text's letters.
    - ``chars_per_token``, ``byte_share`` and ``token_entropy`` (from 0 to 1), each with one value per vocabulary.

    Null text is treated as empty: all its metrics are 0 and it fails. Duplicate rows are processed independently,
    empty input yields empty output, and existing columns with the same names are overwritten.
    """

    def compute_metrics(text: str) -> tuple:
        # Normalize whitespace: layout is not a quality signal, and some vocabularies encode newlines as byte tokens.
        normalized = " ".join(text.split())
        vocab_metrics = [
            _compute_fertility_metrics(normalized, vocabulary.encoder())
            for vocabulary in vocabularies
        ]
        return (
            *_compute_word_stats(text),
            _detect_script(text),
            *(
                [metrics[i] for metrics in vocab_metrics]
                for i in range(len(_METRIC_MARGINS))
            ),
        )

    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return with_udf_columns(
        docs, compute_metrics, _METRICS_SCHEMA, sanitize_text()
    ).withColumn("base_failed", base_failed)


def fit_bands(metrics_df: DataFrame) -> DataFrame:
    """Fit one row of ``bands`` per (``script``, ``lang``), plus one row per ``script`` with a null ``lang``.

    Uses every document that passes the fixed rules. Quartiles are exact over values rounded to three decimals, so
    each task shuffles only a small histogram regardless of how many documents a language has.
    """
    histogram_df = (
        metrics_df.filter("NOT base_failed")
        .unpivot(["script", "lang"], list(_METRIC_MARGINS), "metric", "values")
        .select(
            "script",
            "lang",
            "metric",
            posexplode("values").alias("vocabulary", "value"),
        )
        .groupBy(
            "script",
            "lang",
            "metric",
            "vocabulary",
            (rint(col("value") * 1000) / 1000).alias("value"),
        )
        .count()
        .withColumn("lang", expr("explode(array_distinct(array(lang, NULL)))"))
    )
    quartiles_df = (
        histogram_df.groupBy("script", "lang", "metric", "vocabulary")
        .agg(
            percentile("value", [0.25, 0.5, 0.75], col("count")).alias("at"),
            F.sum("count").alias("documents"),
        )
        .filter(col("documents") >= MIN_BAND_DOCUMENTS)
        .selectExpr(
            "*", "at[1] AS median", f"{BAND_IQR_MULTIPLIER} * (at[2] - at[0]) AS reach"
        )
    )

    def build_margin_sql(side: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {getattr(margins, side)}"
            for name, margins in _METRIC_MARGINS.items()
        )
        return f"greatest(reach, CASE metric {cases} END)"

    band = expr(
        f"struct(metric, vocabulary, median - {build_margin_sql('below')} AS low, median + {build_margin_sql('above')} AS high)"
    )
    return quartiles_df.groupBy("script", "lang").agg(
        sort_array(collect_list(band)).alias("bands")
    )


def apply_bands(
    metrics_df: DataFrame,
    bands: DataFrame,
    fallback: Mapping[str, tuple[float, float]] = FALLBACK_BANDS,
) -> DataFrame:
    """Check metrics against their bands, adding ``band`` (level used), ``out_of_band`` (failed metrics) and ``kept``.

    Each document uses the ``language`` bands for its script. If its ``lang`` is null or rare, it uses the ``script``
    bands, and if the script is also rare, the ``fallback`` bands. Bounds are inclusive. Existing columns with the
    three output names are overwritten, and empty input yields empty output.
    """
    bands = materialize(bands, "bands")
    num_band_rows = bands.count()
    df = metrics_df.select(struct("*").alias("row"), "script", "lang")
    df = lookup_join(
        df,
        bands.withColumnRenamed("bands", "own"),
        ["script", "lang"],
        "left",
        num_band_rows,
    )
    df = lookup_join(
        df, bands.filter("lang IS NULL").drop("lang"), ["script"], "left", num_band_rows
    )

    value_cases = " ".join(
        f"WHEN '{name}' THEN row.{name}[band.vocabulary]" for name in _METRIC_MARGINS
    )
    in_band_sql = f"CASE band.metric {value_cases} END BETWEEN band.low AND band.high"
    fallback_sql = ", ".join(
        f"transform(row.{name}, (value, at) -> struct('{name}' metric, at vocabulary, {low}D low, {high}D high))"
        for name, (low, high) in sorted(fallback.items())
    )
    failed_metrics = expr(
        f"array_distinct(filter(coalesce(own, bands, concat({fallback_sql})), band -> NOT {in_band_sql}).metric)"
    )
    band_level = expr(
        "CASE WHEN own IS NOT NULL THEN 'language' WHEN bands IS NOT NULL THEN 'script' ELSE 'fallback' END"
    )
    passes_filters = ~col("row.base_failed") & (size(failed_metrics) == 0)
    result_row = (
        col("row")
        .withField("kept", passes_filters)
        .withField("out_of_band", failed_metrics)
        .withField("band", band_level)
    )
    return df.select(result_row.alias("row")).select("row.*")


def _compute_word_stats(text: str) -> tuple[int, int, int, int, int]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    num_whitespace = len(data) - sum(map(len, words))
    num_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return (
        len(words),
        len(text) - num_whitespace,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 3:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    bigrams = word_ids[:-2] * len(words) + word_ids[1:-1]
    if len(words) ** 3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * len(words) + word_ids[2:]
    order = trigrams.argsort()
    duplicate_indices = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])[
            :, None
        ]
        + np.arange(3)
    ] = True
    return int(np.count_nonzero(is_repeated))


def _compute_fertility_metrics(
    text: str, encoder: Encoder
) -> tuple[float, float, float]:
    ids = encoder.ids(text)
    if not len(ids):
        return 0.0, 0.0, 0.0
    return (
        len(text) / len(ids),
        np.count_nonzero(encoder.is_byte[ids]) / len(ids),
        _compute_normalized_entropy(ids),
    )


def _compute_normalized_entropy(ids: np.ndarray) -> float:
    """Return the mean token entropy per window, normalized by the maximum entropy (all tokens distinct)."""
    if len(ids) < 2:
        return 0.0
    num_windows = max(round(len(ids) / _ENTROPY_WINDOW_TOKENS), 1)
    keys = np.sort(
        np.arange(0, len(ids) * num_windows, num_windows) // len(ids) << 32 | ids
    )
    boundaries = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    counts = boundaries[1:] - boundaries[:-1]
    return max(
        1
        - float((counts * np.log(counts)).sum())
        / (len(ids) * math.log(len(ids) / num_windows)),
        0.0,
    )


def _detect_script(text: str) -> str:
    code_units = np.frombuffer(text.encode("utf-16-le"), np.uint16)
    letter_counts = np.bincount(
        _build_script_lookup()[code_units], minlength=len(SCRIPTS) + 2
    )[1:]
    return [OTHER_SCRIPT, *SCRIPTS][letter_counts.argmax()]


@cache
def _build_script_lookup() -> np.ndarray:
    """Map each BMP code point to a script id: 0 for non-letters, 1 for other scripts, 2 and up for ``SCRIPTS``."""
    bmp_chars = "".join(map(chr, range(1 << 16)))
    lookup = np.zeros(1 << 16, np.uint8)
    patterns = [
        r"\p{L}+",
        *(rf"(?:(?=\p{{L}})\p{{Script={script}}})+" for script in SCRIPTS),
    ]
    for script_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(pattern, bmp_chars):
            lookup[match.start() : match.end()] = script_id
    return lookup
