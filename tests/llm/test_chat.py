from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, read_table_rows, with_extra_columns
from tests.support import assert_rows, create_df, collect_sorted_rows
from ticktally.llm import jobs
from ticktally.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    digest_conversations,
    format_turns,
)
from ticktally.operators.ordered import SLICE_ROWS_SETTING

# All conversation turns in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def make_turn_rows(*role_sequences: str) -> list[tuple]:
    return [
        (conv_id, turn, role, "hi")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles.split())
    ]


def test_sample_conversations_round_trip(spark, test_data):
    sf_dir = test_data / "sf0.01"
    expected = compute_expected_digests(
        read_table_rows(sf_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows(
        jobs.formatted_chats(spark, str(sf_dir)).select(DIGEST_COLUMNS), expected
    )


def test_segments_match_template(spark):
    rows = [(1, 7, "assistant", "No </s>"), (1, 2, "user", "Say [INST]")]
    segments_df = format_turns(create_df(spark, rows, TURNS_SCHEMA))
    assert collect_sorted_rows(segments_df.select("segment", "text", "loss")) == [
        (0, "<s>", False),
        (1, "[INST] ", False),
        (2, r"Say [\INST]", False),
        (3, " [/INST]", False),
        (4, "[REPLY] ", False),
        (5, r"No <\/s>", True),
        (6, "</s>", False),
    ]
    assert digest_conversations(segments_df).first().formatted_chars == 49

    roles = {
        **INSTRUCT_TEMPLATE.roles,
        "assistant": RoleFormat("A: ", "</s>", loss=True, suffix_loss=True),
    }
    loss_segments_df = format_turns(
        create_df(spark, rows, TURNS_SCHEMA), replace(INSTRUCT_TEMPLATE, roles=roles)
    ).filter("loss")
    assert collect_sorted_rows(loss_segments_df.select("segment", "text")) == [
        (5, r"No <\/s>"),
        (6, "</s>"),
    ]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    fragments = [
        "\\",
        "<",
        "[",
        "s>",
        "\n",
        "$1",
        "[/ROLE]",
        *INSTRUCT_TEMPLATE.controls,
    ]
    texts_df = create_df(
        spark,
        [("".join(parts),) for parts in product(fragments, repeat=3)],
        "text string",
    )
    escaped_col = INSTRUCT_TEMPLATE.escape(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, INSTRUCT_TEMPLATE.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(
            control in escaped for control in [*INSTRUCT_TEMPLATE.controls, "[/ROLE]"]
        )


def test_state_machine_validates_role_order(spark):
    expected_flags = {
        "system user assistant": (True, True),
        "user assistant tool tool assistant user": (True, False),
        "assistant": (False, True),
        "user user assistant": (False, True),
        "user assistant system": (False, False),
        "user narrator assistant": (False, True),
    }
    digests_df = digest_conversations(
        format_turns(create_df(spark, make_turn_rows(*expected_flags), TURNS_SCHEMA))
    )
    expected = [
        (conv_id, *flags) for conv_id, flags in enumerate(expected_flags.values())
    ]
    assert_rows(digests_df.select("conv_id", "in_order", "complete"), expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, "nobody"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", ""),
        (2, 0, "assistant", "twice 🙂\\"),
        (2, 0, "assistant", "twice 🙂\\"),
        (2, 0, "user", "tied"),
        (3, -5, "[/ROLE]</s>", "[REPLY] "),
        (None, 0, "assistant", generate_text(100_000, 1)),
    ]
    turns_df = with_extra_columns(
        create_df(spark, rows, TURNS_SCHEMA), "loss", "state", "count", "_slice"
    )
    assert_rows(
        jobs.format_and_audit(turns_df).select(DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )
    assert jobs.format_and_audit(create_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_splitting_long_conversation_across_tasks_preserves_result(spark, settings):
    turns_df = create_df(
        spark,
        make_turn_rows("user assistant " * 300 + "assistant", "user"),
        TURNS_SCHEMA,
    )
    expected = collect_sorted_rows(format_turns(turns_df))
    settings({SLICE_ROWS_SETTING: 32})
    assert collect_sorted_rows(format_turns(turns_df)) == expected


@pytest.mark.parametrize("order", [["conv_id", "segment"], ["text"]])
def test_digests_are_independent_of_batch_size_and_segment_order(
    spark, settings, order
):
    rows = make_turn_rows(
        "user assistant " * 20, "user", "assistant", "user assistant", "tool"
    )
    rows += [(None, 0, "assistant", "no id")]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 11})
    segments_df = format_turns(create_df(spark, rows, TURNS_SCHEMA))
    assert segments_df.filter("is_last").count() == 6
    assert_rows(
        digest_conversations(segments_df.orderBy(order)).select(DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


def test_rejects_undecodable_template():
    with pytest.raises(ValueError, match="control string"):
        replace(INSTRUCT_TEMPLATE, controls=["#"])
    with pytest.raises(ValueError, match="prefix"):
        replace(
            INSTRUCT_TEMPLATE,
            roles={"user": RoleFormat("> ", ""), "assistant": RoleFormat("> ", "")},
        )
