"""Test conversation deduplication and rendering. All chat turns are synthetic."""

from random import Random

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import TABLES, with_clashing_columns
from tests.rows import create_df
from tickloom.llm.chats import ChatTemplate, format_chats, maximal_conversations

PLAIN_TEMPLATE = ChatTemplate("", ": ", ";")


def turns(spark, rows):
    return with_clashing_columns(create_df(spark, rows, TABLES["conversations"]))


def test_drops_conversations_that_are_prefixes_of_others(spark):
    rng = Random(1)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [rng.choices(choices, k=rng.randint(1, 6)) for _ in range(400)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in zip(sorted(rng.sample(range(-9, 9), len(chat))), chat)
    ]
    expected = {
        conv_id: (chats.count(chat), "".join(f"{role}: {text};" for role, text in chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(chat != c and chat == c[: len(chat)] for c in chats)
    }
    actual, part_counts = {}, {}
    for conv_id, part, _, copies, text in sorted(
        collect_rows(format_chats(turns(spark, rows), PLAIN_TEMPLATE, 4))
    ):
        assert part == part_counts.get(conv_id, 0)
        part_counts[conv_id], actual[conv_id] = part + 1, (
            copies,
            actual.get(conv_id, (0, ""))[1] + text,
        )
    assert actual == expected


def test_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (1, None, None, None),
        (2, 7, "user", "hi"),
        *[
            (conv_id, 0, "user", text)
            for conv_id in (3, 4)
            for text in ("tied", "too")[:: conv_id * 2 - 7]
        ],
        (5, 0, "user", long_text),
        (6, 0, "us", "erhi"),
        (None, 0, "user", "stray"),
    ]
    rendered = collect_rows(format_chats(turns(spark, rows), PLAIN_TEMPLATE))
    assert_rows_equal(
        [(*row[:4], *sorted(row[4].split(";"))[1:]) for row in rendered],
        [
            (1, 0, 1, 1, "user: hi"),
            (1, 1, 1, 1, "unknown: "),
            (3, 0, 2, 2, "user: tied", "user: too"),
            (5, 0, 1, 1, f"user: {long_text}"),
            (6, 0, 1, 1, "us: erhi"),
        ],
    )


def test_deduplicates_snapshots_spanning_multiple_slices(spark):
    lengths = {1: 1024, 2: 5000, 3: 4999, 4: 5000}
    rows = [
        (conv_id, turn, "user", str(turn % 7))
        for conv_id in lengths
        for turn in range(lengths[conv_id])
    ]
    swapped = [(5, turn, "user", str((turn ^ 1) % 7)) for turn in range(1024)]
    assert_rows_equal(
        maximal_conversations(turns(spark, rows + swapped)),
        [(2, 5000, 2), (5, 1024, 1)],
    )
