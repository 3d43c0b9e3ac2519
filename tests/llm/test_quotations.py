"""Tests for reconstructing message threads from quoted text. All messages and authors are synthetic."""

from __future__ import annotations

import random
import re
import textwrap

from lodgeline.llm.quotations import THREAD_COLUMNS, link_quotations, render_chats
from lodgeline.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, written_plans
from tests.llm.building import (
    assert_conflicting_columns_unchanged,
    prose,
    with_conflicting_columns,
)

SCHEMA = "message_id bigint, sent_at bigint, role string, text string"


def test_reconstructs_mailing_list_threads_with_edge_cases(spark):
    question = "Which kettle boils fastest?\nMine takes an age. It is made of tin."
    code = "Try this:\n```\n>>> boil(kettle)\n```"
    long_text = "\n".join(prose(seed, 6) for seed in range(20_000))
    rows = [
        (1, 10, "user", question),
        (
            2,
            20,
            "assistant",
            "Ann wrote:\r\n\r\n> WHICH kettle\r\n> boils fastest?\r\n\r\nA copper kettle, surely.",
        ),
        (3, 30, None, f"Fill it less.\n\n>It is made of tin.\n\n{code}"),
        (
            4,
            40,
            "user",
            "> Ann wrote:\n> > Which kettle boils fastest?\n>\n> A copper kettle, surely.\nThank you.",
        ),
        (
            5,
            40,
            "user",
            "> A message that was lost.\n>> Mine takes an age.\nSo does mine.",
        ),
        (6, 5, "user", "> A copper kettle, surely.\nQuoted before it was said."),
        *[(7, None, "user", None)] * 2,
        (None, 60, "user", ""),
        (8, 70, "user", long_text),
        (9, 80, "user", textwrap.indent(long_text, "> ")),
    ]
    with written_plans() as plans:
        threaded_df = link_quotations(
            with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
        )
    result = threaded_df.collect()
    assert_same_rows(
        [
            (row.message_id, *[row[name] for name in THREAD_COLUMNS], row.text)
            for row in result
        ],
        [
            (1, 1, 0, 0, None, None, question),
            (2, 1, 1, 1, 1, 1, "A copper kettle, surely."),
            (4, 1, 2, 2, 2, 1, "Thank you."),
            (3, 1, 3, 1, 1, 1, f"Fill it less.\n\n{code}"),
            (5, 1, 4, 1, 1, 2, "So does mine."),
            (6, 6, 0, 0, None, None, "Quoted before it was said."),
            (7, 7, 0, 0, None, None, ""),
            (None, None, 0, 0, None, None, ""),
            (8, 8, 0, 0, None, None, long_text),
            (9, 8, 1, 1, 8, 1, ""),
        ],
    )
    assert_conflicting_columns_unchanged(result)
    assert not re.search(
        "Python|Pandas|InArrow",
        " ".join([*plans[spark], get_physical_plan(threaded_df)]),
    )

    chats = (
        render_chats(threaded_df.where("thread_id = 1"), turns_per_part=3)
        .orderBy("part")
        .collect()
    )
    assert chats[0].chat.endswith(
        "\nA copper kettle, surely.<|im_end|>\n<|im_start|>user\nThank you.<|im_end|>"
    )
    assert [row.chat.count("<|im_start|>") for row in chats] == [3, 2]


def test_reconstructs_random_threads_with_skewed_parent_and_shared_signature(
    spark, as_if_large
):
    rng = random.Random(9)
    parent_ids = [
        None,
        *[
            rng.choice([None, 0, 0, n - 1, n - 1, rng.randrange(n)])
            for n in range(1, 150)
        ],
    ]
    unquoted_texts = [
        f"{prose(message_id, 12)}\nSent from my kettle"
        for message_id in range(len(parent_ids))
    ]
    texts = []
    for message_id, parent_id in enumerate(parent_ids):
        texts.append(
            unquoted_texts[message_id]
            if parent_id is None
            else f"{textwrap.indent(texts[parent_id], '> ')}\n{unquoted_texts[message_id]}"
        )

    def traverse_preorder(message_id: int, depth: int) -> list[tuple[int, int]]:
        subtrees = [
            traverse_preorder(reply_id, depth + 1)
            for reply_id, parent_id in enumerate(parent_ids)
            if parent_id == message_id
        ]
        return sum(subtrees, [(message_id, depth)])

    expected = [
        (
            message_id,
            root_id,
            position,
            depth,
            parent_ids[message_id],
            unquoted_texts[message_id],
        )
        for root_id in range(len(parent_ids))
        if parent_ids[root_id] is None
        for position, (message_id, depth) in enumerate(traverse_preorder(root_id, 0))
    ]
    messages_df = create_small_dataframe(
        spark, [(n, n // 4, "user", text) for n, text in enumerate(texts)], SCHEMA
    ).repartition(3)
    assert_same_rows(
        link_quotations(messages_df).select("message_id", *THREAD_COLUMNS[:-1], "text"),
        expected,
    )


def test_links_quotes_only_within_same_mailing_list(spark):
    text = "The same words twice."
    rows = [
        (1, 1, "cooks", text),
        (2, 2, "smiths", text),
        (3, 3, "cooks", f"> {text}"),
        (4, 4, None, f"> {text}"),
    ]
    threaded_df = link_quotations(
        create_small_dataframe(spark, rows, SCHEMA.replace("role", "list")),
        within=["list"],
    )
    assert_same_rows(
        threaded_df.select("message_id", "parent_id"),
        [(1, None), (2, None), (3, 1), (4, None)],
    )


def test_empty_input_produces_empty_result(spark):
    assert link_quotations(create_small_dataframe(spark, [], SCHEMA)).collect() == []
