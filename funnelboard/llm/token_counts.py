"""Token counts for each field or section of a document.

Tokens can span section boundaries, so encoding sections separately gives counts that do not sum to the document
total. Instead, each document is encoded once and its tokens are matched to sections by character offset.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline_outer,
    length,
    lit,
    struct,
)

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.llm.vocabularies import Vocabulary

ALLOCATION_RULES = ("first", "last", "largest")
# One or more newlines. A regex that starts with a literal character is several times faster to search for.
PARAGRAPH_END = r"\n\n*"
SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_SECTION_COUNTS_SCHEMA = """counted array<struct<section: int, name: string, start: bigint, end: bigint, n_tokens: bigint,
              token_share: double, n_crossing: bigint, doc_tokens: bigint>>"""


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and record each field's span in ``sections``.

    Null fields are treated as empty. Separators are not part of any section.
    """
    values = [sanitize_text(name) for name in fields]
    start, sections = lit(0).cast("long"), []
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*sections)}
    )


def count_section_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rule: str = "largest",
    ending: str | None = None,
) -> DataFrame:
    """Return one row of token counts for each span in ``sections`` (code point offsets, end exclusive).

    If ``ending`` is set, that column is not required: the text is split into unnamed sections after each match
    of the pattern.

    A token that crosses a boundary is assigned to one section according to ``rule``: the ``first`` or ``last`` it
    overlaps, or the one with the ``largest`` overlap, with ties going to the first. The result has ``doc_id``, the
    section's index in ``sections`` as ``section``, its ``name``, ``start`` and ``end``, and:

    - ``n_tokens``: the number of tokens assigned to the section by the rule.
    - ``token_share``: the token count with boundary-crossing tokens prorated by character overlap instead.
    - ``n_crossing``: the number of tokens that lie only partly in the section.
    - ``doc_tokens``: the document's total token count. ``n_tokens`` and ``token_share`` each sum to this.

    Tokens outside every section are counted in an extra row with a null ``section``; a document without sections
    has only that row. Null text is treated as empty. Sections are clipped to the text, a null start or end defaults
    to that of the text, and overlaps go to the section that starts first. Null sections are skipped.
    Texts are never truncated. Rows are not deduplicated, and no shuffle is needed.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")

    def count_tokens(
        text: str, raw_sections: list[dict | None] | None = None
    ) -> tuple[list]:
        sections = (
            _split_sections(text, ending)
            if ending
            else _normalize_sections(raw_sections or [], len(text))
        )
        starts, ends = vocabulary.encoder().spans(text)
        # Attribute a zero-width token, such as an inserted space, to the next character.
        allocations = _allocate_tokens(
            starts,
            np.maximum(ends, starts + 1),
            [section[2:] for section in sections],
            rule,
        )
        records = [
            (*section, *counts, len(starts))
            for section, counts in zip(sections, allocations)
        ]
        n_unassigned = len(starts) - sum(counts[0] for counts in allocations)
        if n_unassigned or not sections:
            records.append(
                (
                    None,
                    None,
                    None,
                    None,
                    n_unassigned,
                    float(n_unassigned),
                    0,
                    len(starts),
                )
            )
        return (records,)

    input_cols = [sanitize_text()] if ending else [sanitize_text(), col("sections")]
    counts_df = with_udf_columns(
        docs, count_tokens, _SECTION_COUNTS_SCHEMA, *input_cols
    )
    return counts_df.select("doc_id", inline_outer("counted"))


def _split_sections(text: str, ending: str) -> list[tuple[int, None, int, int]]:
    boundaries = sorted(
        {0, len(text), *(match.end() for match in re.finditer(ending, text))}
    )
    return [
        (position, None, start, end)
        for position, (start, end) in enumerate(pairwise(boundaries))
    ]


def _normalize_sections(
    sections: list[dict | None], text_length: int
) -> list[tuple[int, str | None, int, int]]:
    """Return non-overlapping (position, name, start, end) tuples, sorted by offset and clipped to the text."""
    sorted_starts = sorted(
        (section["start"] or 0, position)
        for position, section in enumerate(sections)
        if section
    )
    result, last_end = [], 0
    for start, position in sorted_starts:
        name = sections[position]["name"]
        end = sections[position]["end"]
        start = min(max(start, last_end), text_length)
        last_end = text_length if end is None else min(max(end, start), text_length)
        result.append((position, name, start, last_end))
    return result


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, spans: list[tuple], rule: str
) -> list[tuple[int, float, int]]:
    """Return each span's assigned, prorated and crossing token counts, by binary search over sorted token offsets.

    Fully contained tokens are contiguous and counted from their index range. Only crossing tokens are iterated over.
    """
    span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
    contained = zip(
        starts.searchsorted(span_starts).tolist(),
        ends.searchsorted(span_ends, "right").tolist(),
    )
    overlapping = zip(
        ends.searchsorted(span_starts, "right").tolist(),
        starts.searchsorted(span_ends).tolist(),
    )
    assigned, overlaps = [], defaultdict(dict)
    for span, (
        (span_start, span_end),
        (first, stop),
        (overlap_first, overlap_stop),
    ) in enumerate(zip(spans, contained, overlapping)):
        assigned.append(max(stop - first, 0))
        if span_start < span_end and overlap_stop - overlap_first > assigned[span]:
            for token in (
                *range(overlap_first, first),
                *range(max(first, stop), overlap_stop),
            ):
                overlaps[token][span] = int(
                    min(ends[token], span_end) - max(starts[token], span_start)
                )

    prorated = list(map(float, assigned))
    crossing = [0] * len(spans)
    for chars_by_span in overlaps.values():
        assigned[
            {
                "first": min(chars_by_span),
                "last": max(chars_by_span),
                "largest": max(chars_by_span, key=chars_by_span.get),
            }[rule]
        ] += 1
        total_overlap = sum(chars_by_span.values())
        for span, overlap in chars_by_span.items():
            prorated[span] += overlap / total_overlap
            crossing[span] += 1
    return list(zip(assigned, prorated, crossing))
