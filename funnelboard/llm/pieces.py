"""SentencePiece encoding and decoding, with each token's byte offsets in the original text."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelboard.llm.corpus import sanitize_text
from funnelboard.llm.udfs import with_udf_columns
from funnelboard.llm.vocabularies import SentencePieceEncoder, Vocabulary

# Token ids and offsets are packed into binary values as little-endian uint32, the format that trainers load.
PACKED_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "ids binary, boundaries binary"
_DECODED_SCHEMA = "decoded string"


def encode_pieces(docs: DataFrame, model: Vocabulary, framed: bool = True) -> DataFrame:
    """Tokenize ``text`` and add ``ids`` and ``boundaries`` columns, both packed as ``PACKED_DTYPE``.

    The ids match SentencePiece's output with sampling disabled. Token ``i`` covers the UTF-8 bytes of ``text``
    from ``boundaries[i]`` up to ``boundaries[i + 1]``: the text is normalised by longest match against the
    model's character map, and tokens are mapped back through the resulting alignment. When several tokens share
    one source character, the last gets its bytes and the others get empty spans. The BOS and EOS tokens, which
    ``framed`` adds if the model defines them, also have empty spans.

    Null text is treated as empty and yields only those two tokens. Text is never truncated. Rows are encoded
    independently, so duplicates are preserved and there is no shuffle. Empty input yields empty output, and
    existing ``ids`` and ``boundaries`` columns are overwritten.
    """
    return with_udf_columns(
        docs,
        partial(_encode, _validate_model(model), framed),
        _ENCODED_SCHEMA,
        sanitize_text(),
    )


def decode_pieces(encoded_docs: DataFrame, model: Vocabulary) -> DataFrame:
    """Decode the ``PACKED_DTYPE`` ``ids`` into a ``decoded`` column. Null or empty ids yield an empty string."""
    return with_udf_columns(
        encoded_docs,
        partial(_decode, _validate_model(model)),
        _DECODED_SCHEMA,
        col("ids"),
    )


def encode_and_decode_pieces(
    docs: DataFrame, model: Vocabulary, framed: bool = True
) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` into one UDF, using one Python worker per task instead of two."""
    _validate_model(model)

    def round_trip(text: str) -> tuple[bytes, bytes, str]:
        ids, boundaries = _encode(model, framed, text)
        return ids, boundaries, *_decode(model, ids)

    return with_udf_columns(
        docs, round_trip, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}", sanitize_text()
    )


def _encode(model: Vocabulary, framed: bool, text: str) -> tuple[bytes, bytes]:
    encoder = model.encoder()
    ids, boundaries = encoder.aligned(text)
    if framed and (bos_id := encoder.processor.bos_id()) >= 0:
        ids = np.concatenate([[bos_id], ids])
        boundaries = np.concatenate([boundaries[:1], boundaries])
    if framed and (eos_id := encoder.processor.eos_id()) >= 0:
        ids = np.concatenate([ids, [eos_id]])
        boundaries = np.concatenate([boundaries, boundaries[-1:]])
    return ids.astype(PACKED_DTYPE).tobytes(), boundaries.astype(PACKED_DTYPE).tobytes()


def _decode(model: Vocabulary, ids: bytes | None) -> tuple[str]:
    return (
        (
            model.encoder().processor.decode(
                np.frombuffer(ids, PACKED_DTYPE).astype(np.int32)
            )
            if ids
            else ""
        ),
    )


def _validate_model(model: Vocabulary) -> Vocabulary:
    if model.kind is not SentencePieceEncoder:
        raise ValueError("a SentencePiece .model file is needed")
    return model
