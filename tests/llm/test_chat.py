"""Tests for chat formatting and reply trees. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from statmill.llm.chat import audit_formatted, format_branches, masked_text, parse_turns
from statmill.llm.reply_trees import select_best_branches, turns_to_messages
from tests.llm.corpus import (
    assert_native_plan,
    assert_rows,
    with_conflicting_columns,
    create_df,
)

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_best_branches_match_brute_force_on_random_trees(spark):
    rng, rows, expected = random.Random(5), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (17, 1), (40, 2), (300, 300), (25, 5)]
    ):
        parents = [None] + [
            rng.randint(max(n - max_parent_offset, 0), n - 1) for n in range(1, size)
        ]
        scores, paths = [float(rng.randint(0, 2)) for _ in parents], []
        for n, parent in enumerate(parents):
            paths.append([n] if parent is None else [*paths[parent], n])
            rows.append((conv_id, n, parent, "user", f"m{n}", scores[n]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(leaf_paths[:3], 1):
            expected += [
                (conv_id, rank, turn, "user", f"m{n}") for turn, n in enumerate(path)
            ]
    branches = select_best_branches(
        with_conflicting_columns(create_df(spark, rows, MESSAGE_SCHEMA)), per_tree=3
    )
    assert_rows(branches, expected)
    assert_native_plan(audit_formatted(format_branches(branches)))


def test_handles_orphans_cycles_nulls_and_duplicate_messages(spark):
    rows = [
        (None, 1, 99, None, "orphan", None),
        *[(None, 2, 1, "assistant", None, 1.0)] * 2,
    ]
    rows += [
        (1, 1, 2, "user", "loop", 0.0),
        (1, 2, 1, "user", "loop", 0.0),
        (1, 3, 2, "user", "tail", 9.0),
    ]
    rows += [
        (1, 4, None, "user", "root", 0.0),
        (1, None, 4, "user", "no id", 0.0),
        (2, 1, 1, "user", "self", 0.0),
    ]
    assert_rows(
        select_best_branches(create_df(spark, rows, MESSAGE_SCHEMA), per_tree=5),
        [
            (None, 1, 0, None, "orphan"),
            (None, 1, 1, "assistant", None),
            (1, 1, 0, "user", "root"),
        ],
    )


def test_special_tokens_are_escaped_and_turns_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        "<|end|>\n",
        "<|turn|>",
        "<|says|>",
        "</s>",
        "[INST]",
        "[/INST]",
        "s>",
        *"<[\\\\|/\n😀﻿$",
    ]

    def random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", random_string()]), random_string())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append(
        [("assistant", "<" + "\\" * 200_000 + "|")] + [("assistant", "é" * 50)] * 5000
    )
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted = format_branches(
        create_df(spark, rows, TURN_SCHEMA).withColumn("branch", F.lit(1))
    )
    text = F.col("text")
    parsed_rows = formatted.select(
        "conv_id", text, parse_turns(text), masked_text(text, F.col("loss_mask"))
    ).collect()
    assert len(parsed_rows) == len(chats)
    for conv_id, full_text, turns, loss_text in parsed_rows:
        assert list(map(tuple, turns)) == chats[conv_id]
        assert loss_text == "".join(
            body for role, body in chats[conv_id] if role == "assistant"
        )
        assert (
            full_text.count("<|") == 3 * len(turns)
            and "</s>" not in full_text
            and "[INST]" not in full_text
        )


def test_formats_numbered_turns_with_gaps_ties_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 0, None, None),
        *[(1, 7, "assistant", "<s>")] * 2,
    ]
    formatted = format_branches(
        select_best_branches(
            turns_to_messages(
                with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
            )
        )
    )
    expected_turns = [
        ("", ""),
        ("assistant", r"<\s>"),
        ("assistant", r"<\s>"),
        ("user", "b"),
        ("user", "last"),
    ]
    text = "".join(
        f"<|turn|>{role}<|says|>{body}<|end|>\n" for role, body in expected_turns
    )
    turns_hash = hashlib.sha256(
        b"\n\nassistant\n<s>\nassistant\n<s>\nuser\nb\nuser\nlast\n"
    ).hexdigest()
    loss_hash = hashlib.sha256(b"<s><s>").hexdigest()
    assert formatted.first().text == text
    assert_rows(
        audit_formatted(formatted), [(1, 5, turns_hash, 6, loss_hash, len(text), 1)]
    )


def test_turns_with_arbitrary_numbering_are_linked_in_order(spark):
    rng = random.Random(7)
    turn_numbers = [None, -3, 0, 1, 2, 3, 9]
    rows = [
        (conv_id, rng.choice(turn_numbers), "user", rng.choice("abc"))
        for conv_id in [None, *range(60)]
        for _ in range(rng.randint(1, 7))
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, *message)
            for cid, turn, *message in rows
            if cid == conv_id
        )
        expected += [
            (conv_id, 1, position, *row[2:]) for position, row in enumerate(turns)
        ]
    assert_rows(
        select_best_branches(turns_to_messages(create_df(spark, rows, TURN_SCHEMA))),
        expected,
    )


def test_handles_empty_input(spark):
    assert format_branches(
        select_best_branches(turns_to_messages(create_df(spark, [], TURN_SCHEMA)))
    ).isEmpty()
