"""Build a prefix trie over conversations and measure how much text prefix sharing saves.

1. Identify each prefix by a 128-bit hash: the XOR of its turns' hashes, each of which includes the turn's depth. One
   window computes this for every prefix of a conversation, without shuffling any text.
2. Deduplicate identical conversations into one weighted sequence, keeping a list of their ids.
3. Find the leaves with an anti-join that drops sequences that are proper prefixes of others.
4. Aggregate the sequences' weighted prefixes into nodes.

No traversal is needed. Each node is counted only by its lowest ``conv_id``, so every subtree total is a sum over the
sequences that pass through the subtree's root. These sums, including the trie root's, are partially aggregated
in each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from funnelboard.functions.numbers import coalesce_zero
from funnelboard.llm.conversations import (
    WHITESPACE,
    apply_conversation_window,
    clean_turns,
)
from funnelboard.operators.skew import (
    GroupWindow,
    WindowMeasure,
    lookup_join,
    sum_before,
    group_aggregate,
)
from funnelboard.scratch import materialize

# The ids that end at a node are stored in blocks that differ only in this many low bits, which bounds the array size.
END_BLOCK_BITS = 12

_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one ``node`` per distinct prefix of turns. Its members are the conversations with that prefix.

    Attributes:
        nodes: ``node``, its lowest member ``conv_id``, ``depth``, the parent's ``parent_conv_id``, the member count
            ``n_convs`` and ``n_children``. Also two subtree totals that include the node itself: the leaf count
            ``n_leaves``, and ``saved_tokens``, the sum of each node's last-turn word count times ``n_convs - 1``.
        ends: The sorted ``conv_ids`` of the conversations that end at each ``node``, one row per ``block``.
        turns: The ``role`` and ``text`` of the last turn of each non-root ``node``.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of the conversations in ``turns``, plus any others whose ``conv_id`` is in ``conversations``.

    Conversations without turns end at the root. Turns are ordered by ``turn`` (nulls first), then role, then the
    text's SHA-256; a duplicate row counts as another turn. A null role or text is treated as empty, and rows with a
    null ``conv_id`` are dropped. Texts and conversations have no length limit. Other columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    turns = clean_turns(turns).withColumn("digest", unhex(sha2("text", 256)))
    word_count = regexp_count("text", lit(f"[^{WHITESPACE}]+")).cast("long")
    steps = materialize(
        turns.select("conv_id", "turn", "role", "digest", word_count.alias("words")),
        "steps",
    )
    conv_ids = (
        (steps.limit(0) if conversations is None else conversations)
        .select(col("conv_id").cast("long"))
        .dropna()
    )
    max_prefixes = 2 * steps.count() + conv_ids.count()
    paths = materialize(_paths(steps, conv_ids), "paths", max_rows=max_prefixes)

    block = shiftright("conv_id", END_BLOCK_BITS).alias("block")
    ends = (
        paths.filter("is_end")
        .groupBy("node", block)
        .agg(sort_array(collect_list("conv_id")).alias("conv_ids"))
    )
    ends = materialize(ends, "end-lists", max_rows=max_prefixes)
    max_sequences = ends.count()
    sequences = ends.groupBy("node").agg(
        expr("min(conv_ids[0]) AS conv_id"), expr("sum(size(conv_ids)) AS weight")
    )
    sequences = materialize(sequences, "sequences", max_rows=max_sequences)

    distinct_paths = lookup_join(
        paths, sequences.select("conv_id"), ["conv_id"], max_rows=max_sequences
    )
    branch_points = materialize(
        _find_branch_points(sequences, distinct_paths, max_prefixes),
        "routes",
        max_rows=max_sequences,
    )
    prefixes = lookup_join(paths, branch_points, ["conv_id"], max_rows=max_sequences)
    last_turns = prefixes.filter("depth > greatest(fork_depth, 0)").select(
        "node", "conv_id", "role", "digest"
    )
    node_texts = last_turns.join(
        turns.drop("turn").distinct(), ["conv_id", "role", "digest"]
    )
    return PrefixTrie(
        _aggregate_nodes(prefixes), ends, node_texts.select("node", "role", "text")
    )


def _paths(steps: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one row per conversation prefix: ``node``, ``depth``, its last turn's ``words`` and ``words_after``."""

    def add_prefix_columns(df: DataFrame, window: GroupWindow) -> DataFrame:
        df = window.add(
            df,
            turns_before=sum_before(lit(1)),
            all_turns=group_aggregate(F.sum, lit(1)),
            words_before=sum_before(col("words")),
            all_words=group_aggregate(F.sum, col("words")),
        )
        turn_hashes = {
            half: xxhash64(lit(half), "turns_before", "role", "digest")
            for half in _HALVES
        }
        df = window.add(
            df, **{half: _xor_before(value) for half, value in turn_hashes.items()}
        )
        return df.withColumn(
            "node",
            struct(
                *(
                    col(half).bitwiseXOR(turn_hashes[half]).alias(half)
                    for half in _HALVES
                )
            ),
        )

    non_root_prefixes = apply_conversation_window(
        steps, ["turn", "role", "digest"], add_prefix_columns
    ).selectExpr(
        *("conv_id", "node", "role", "digest", "words"),
        "turns_before + 1 AS depth",
        "turns_before + 1 = all_turns AS is_end",
        "all_words - words_before - words AS words_after",
    )
    conv_totals = steps.unionByName(conv_ids, allowMissingColumns=True).groupBy(
        "conv_id"
    )
    conv_totals = conv_totals.agg(
        expr("count(digest) = 0 AS is_end"),
        coalesce_zero(F.sum("words")).alias("words_after"),
    )
    root = struct(*(lit(0).cast("long").alias(half) for half in _HALVES))
    root_prefixes = conv_totals.withColumns(
        {"node": root, "depth": lit(0), "words": lit(0)}
    )
    return non_root_prefixes.unionByName(root_prefixes, allowMissingColumns=True)


def _xor_before(value: Column) -> WindowMeasure:
    """Return a running XOR over the group's preceding rows, which is 0 for the first row."""

    def running_xor(column: Column, window: WindowSpec) -> Column:
        return coalesce_zero(
            bit_xor(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return WindowMeasure(
        value,
        running_xor,
        bit_xor,
        lambda local_xor, carry: local_xor.bitwiseXOR(carry),
    )


def _find_branch_points(
    sequences: DataFrame, prefixes: DataFrame, max_prefixes: int
) -> DataFrame:
    """Return each sequence's ``conv_id``, ``weight`` and ``is_leaf``, and where it diverges from those with lower ids.

    The branch point is the deepest node it shares with a lower id, ``fork_conv_id``. The sequence has the lowest id
    in all of its nodes below ``fork_depth``, and ``own_words`` is the word count of those nodes.
    """
    shared_prefixes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), count("*").alias("sequences")
    )
    shared_prefixes = materialize(
        shared_prefixes.filter("sequences > 1").drop("sequences"),
        "shared-prefixes",
        max_rows=max_prefixes,
    )
    # Sequences are distinct, so one whose last node is shared must be a proper prefix of another.
    leaves = sequences.join(shared_prefixes, "node", "left_anti").selectExpr(
        "conv_id", "true AS is_leaf"
    )
    duplicate_prefixes = lookup_join(prefixes, shared_prefixes, ["node"]).filter(
        "smallest < conv_id"
    )
    forks = duplicate_prefixes.groupBy("conv_id").agg(
        F.max("depth").alias("fork_depth"),
        max_by("smallest", "depth").alias("fork_conv_id"),
        F.min("words_after").alias("own_words"),
    )
    branch_points = (
        sequences.drop("node")
        .join(leaves, "conv_id", "left")
        .join(forks, "conv_id", "left")
    )
    return branch_points.fillna(-1, "fork_depth")


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    agg_exprs = [
        "min(conv_id) AS conv_id",
        "min(depth) AS depth",
        "min_by(if(depth = fork_depth + 1, fork_conv_id, conv_id), conv_id) AS parent_conv_id",
        "sum(weight) AS n_convs",
        "count_if(NOT is_end AND depth >= fork_depth) AS n_children",
        "count_if(is_leaf) AS n_leaves",
        # Total words from this node onward, minus one copy of the words in nodes where the sequence has the lowest id.
        "sum(weight * (words + words_after) - least(words + words_after, own_words)) AS saved_tokens",
    ]
    return prefixes.groupBy("node").agg(*map(expr, agg_exprs))
