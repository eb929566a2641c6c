"""Chat formatting with deduplication of cumulative conversation snapshots.

Services often log the full conversation on every request, so the log also contains each of its
prefixes. A rolling hash identifies every prefix of every conversation, an anti-join drops the
conversations that are a proper prefix of another, and the rest are rendered.

A prefix hash is the XOR of one term per turn, derived from the turn's content and position. Slices
of a conversation can therefore be hashed independently, and only the per-slice aggregates are
combined in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.projection import alias_columns
from tickloom.storage import materialize

TURNS_PER_PART = 1024

_NULL_TURN_SENTINEL = 2**63 - 1
_SLICE_KEYS = ["conv_id", "slice_no"]
# A prefix is keyed by its length and two independent 64-bit hashes.
_HASH_HALVES = ("low", "high")
_PREFIX_KEYS = ["n_turns", *_HASH_HALVES]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a turn's role, between the role and text, and after the text."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>\n"

    def render(self, turn: Column) -> Column:
        opening, divider, closing = map(
            F.lit, (self.opening, self.divider, self.closing)
        )
        return F.concat(opening, turn["role"], divider, turn["text"], closing)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `maximal_conversations` as rows of `conv_id`, `part`, `n_turns`, `copies` and `text`.

    Each range of `turns_per_part` turn numbers becomes a separate part, so no row or task has to
    hold an unbounded conversation. Parts are numbered from 0, and concatenating them in order gives
    the full text. See `maximal_conversations` for how nulls and duplicates are handled.
    """
    normalized_turns = _normalize_turns(turns, turns_per_part)
    slices = _hash_slices(normalized_turns)
    maximal_parts = slices.join(_select_maximal(slices), "conv_id").select(
        *_SLICE_KEYS, "part", "copies"
    )
    turns_by_slice = normalized_turns.groupBy(*_SLICE_KEYS).agg(
        *alias_columns(turns="collect_set(struct(turn, role, text))")
    )
    sortable_turns = F.transform(
        "turns",
        lambda turn: F.struct(turn["turn"], _turn_digest(turn), turn.alias("said")),
    )
    rendered = F.transform(F.sort_array(sortable_turns)["said"], template.render)
    return turns_by_slice.join(
        materialize(maximal_parts, "chat-parts"), _SLICE_KEYS
    ).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "copies",
        F.array_join(rendered, "").alias("text"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `copies` for conversations that aren't a prefix of a longer one.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Conversations
    are compared by their ordered roles and texts, regardless of the actual turn numbers. Identical
    conversations are deduplicated to the smallest id, and `copies` holds their count.

    Rows with a null id are dropped, and duplicate rows count once. A null role becomes `unknown`, a
    null text becomes empty, and a null turn number sorts last. Ties on turn number are broken by
    content hash. Empty input produces empty output.
    """
    return _select_maximal(_hash_slices(_normalize_turns(turns, TURNS_PER_PART)))


def _select_maximal(slices: DataFrame) -> DataFrame:
    hashes = alias_columns(
        **{half: F.bit_xor(_xor_terms(half)) for half in _HASH_HALVES}
    )
    conversations = slices.groupBy("conv_id").agg(
        *alias_columns(n_turns="sum(size(terms))"), *hashes
    )
    deduplicated = conversations.groupBy(*_PREFIX_KEYS).agg(
        *alias_columns(conv_id="min(conv_id)", copies="count(*)")
    )
    maximal = deduplicated.join(_proper_prefixes(slices), _PREFIX_KEYS, "anti")
    return maximal.select("conv_id", "n_turns", "copies")


def _proper_prefixes(slices: DataFrame) -> DataFrame:
    """Return the distinct keys of all non-empty proper prefixes of the conversations."""
    with_prefix_hashes = _with_preceding_aggregates(
        slices, F.bit_xor, **{half: _xor_terms(half) for half in _HASH_HALVES}
    )
    turns = with_prefix_hashes.select(
        *_SLICE_KEYS,
        "start",
        *_HASH_HALVES,
        F.posexplode("terms").alias("step", "term"),
    )
    preceding_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rolling_hashes = {
        half: F.col(half).bitwiseXOR(
            F.zeroifnull(F.bit_xor(f"term.{half}").over(preceding_window))
        )
        for half in _HASH_HALVES
    }
    return (
        turns.select(*alias_columns(n_turns="start + step", **rolling_hashes))
        .filter("n_turns > 0")
        .distinct()
    )


def _hash_slices(normalized_turns: DataFrame) -> DataFrame:
    """Return each slice with its `part` number, `start` position and per-turn hash `terms`."""

    def hash_turn(digest: Column, index: Column) -> Column:
        position = F.col("start") + index
        return F.struct(
            *(
                F.xxhash64(F.lit(half), position, digest).alias(half)
                for half in _HASH_HALVES
            )
        )

    turn = F.struct("turn", _turn_digest(F.struct("role", "text")).alias("digest"))
    digests = F.sort_array(F.collect_set(turn))["digest"].alias("digests")
    slices = materialize(
        normalized_turns.groupBy(*_SLICE_KEYS).agg(digests), "turn-digests"
    )
    with_offsets = _with_preceding_aggregates(
        slices, F.sum, part=F.lit(1), start=F.size("digests")
    )
    output_cols = alias_columns(
        part="int(part)", start="start", terms=F.transform("digests", hash_turn)
    )
    return materialize(with_offsets.select(*_SLICE_KEYS, *output_cols), "turn-terms")


def _with_preceding_aggregates(
    slices: DataFrame, agg_func: Callable[[Column], Column], **values: Column
) -> DataFrame:
    """Add each of `values` aggregated over the conversation's preceding slices, defaulting to 0."""
    conversation_window = Window.partitionBy("conv_id").orderBy("slice_no")
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_totals = slices.select(*_SLICE_KEYS, *alias_columns(**values))
    preceding_totals = slice_totals.withColumns(
        {name: agg_func(F.col(name)).over(preceding_window) for name in values}
    )
    return slices.join(preceding_totals.dropna(), _SLICE_KEYS, "left").fillna(
        0, list(values)
    )


def _xor_terms(half: str) -> Column:
    return F.aggregate(
        f"terms.{half}", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _turn_digest(turn: Column) -> Column:
    content = F.concat_ws(":", F.octet_length(turn["role"]), turn["role"], turn["text"])
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * _DIGEST_BYTES))


def _normalize_turns(turns: DataFrame, turns_per_slice: int) -> DataFrame:
    filled = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return filled.withColumn("slice_no", F.expr(f"turn div {turns_per_slice}"))
