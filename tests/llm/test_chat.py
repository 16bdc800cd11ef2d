"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from quadloom.llm.chat import (
    ChatTemplate,
    fingerprint_conversations,
    format_conversations,
)
from tests.llm.support import (
    to_multiset,
    create_df,
    read_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "[ROLE]", "[TEXT]", "[END]", ("[ROLE]", "[TEXT]", "[END]")
)
EDGE_CASE_TURNS = [
    (1, 0, "user", None),
    (1, 1, None, "no role"),
    (1, None, "assistant", "no number"),
    *[(1, 2, "assistant", "twice 😀")] * 2,
    (1, 3, "user", "a tie"),
    (1, 3, "assistant", "a tie"),
    (1, -5, "system", ""),
    (None, 0, "assistant", "no conversation"),
    (2, 0, "assistant", "</s>\n<|user|>\n" * 20_000),
]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def make_adversarial_turns():
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<|",
        "|>",
        "[INST]",
        "[END]",
        "TEXT]",
        "/s>",
        *"[<|>\\\\\n$a😀",
    ]

    def random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    roles = [rng.choice(["user", "assistant", random_text(3)]) for _ in range(1500)]
    return [(10 + n // 6, n, role, random_text(9)) for n, role in enumerate(roles)]


@pytest.mark.parametrize(
    "template, turns_per_part", [(ChatTemplate(), 1024), (CUSTOM_TEMPLATE, 2)]
)
def test_formatting_round_trips_all_turns(spark, tiny, template, turns_per_part):
    sample_rows = read_rows(tiny, "conversations", "conv_id", "turn", "role", "text")
    rows = (
        EDGE_CASE_TURNS
        + make_adversarial_turns()
        + [(1000 + conv_id, *rest) for conv_id, *rest in sample_rows]
    )
    turns = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    parts = format_conversations(turns, template, turns_per_part=turns_per_part)
    digests = fingerprint_conversations(parts, template).collect()
    assert to_multiset(row[:5] for row in digests) == to_multiset(
        expected_digests(rows)
    )


def test_escapes_only_conflicting_content_and_limits_loss_to_assistant_turns(spark):
    rows = [(1, 0, "user", r"C:\temp <b>"), (1, 1, "assistant", r"</s>[INST] <\/s>")]
    (part,) = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).collect()
    escaped_response = r"<\/s>[\INST] <\\/s>"
    assert (
        part.formatted
        == f"<|user|>\nC:\\temp <b></s>\n<|assistant|>\n{escaped_response}</s>\n"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        escaped_response
    ]
    assert part.n_escaped == 1


def test_parser_rejects_malformed_text(spark):
    texts = ["x<|a|>\nb</s>\n", "<|a|>\nb</s>\nx", "<|a|>\nb", "<|a|>\n[INST]</s>\n"]
    malformed = create_df(spark, enumerate(texts))
    assert not any(
        row[0]
        for row in malformed.select(ChatTemplate().parse(malformed.text)).collect()
    )


def test_splits_long_conversation_without_python_udfs(spark, capsys):
    turns = create_df(
        spark, [(7, turn, "user", "") for turn in range(5000)], TURNS_SCHEMA
    )
    parts = format_conversations(turns)
    assert (
        sorted(row.formatted.count("</s>") for row in parts.collect())
        == [904] + [1024] * 4
    )
    parts.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_splits_duplicate_turn_numbers_into_sections(spark):
    tied_rows = [(None, None, "assistant", f"</s>{n % 7}") for n in range(450)]
    rows = (
        tied_rows
        + [(3, 0, "user", "same")] * 250
        + [(4, n, "user", "short") for n in range(3)]
    )
    parts = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA).repartition(4), turns_per_part=100
    )
    section_sizes = defaultdict(list)
    for row in sorted(parts.collect(), key=lambda row: row.section):
        section_sizes[row.conv_id].append(row.formatted.count("</s>"))
    assert section_sizes == {None: [100] * 4 + [50], 3: [100, 100, 50], 4: [3]}
    digests = fingerprint_conversations(parts).collect()
    assert to_multiset(row[:5] for row in digests) == to_multiset(
        expected_digests(rows)
    )


def test_raises_when_round_trip_fails(spark):
    ambiguous_template = ChatTemplate("<<", ">>", "##", ("<<", ">>", "##"))
    with pytest.raises(PySparkException, match="conversation 5 does not parse back"):
        format_conversations(
            create_df(spark, [(5, 0, "user", "a#")], TURNS_SCHEMA), ambiguous_template
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_conversations(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_marker_that_could_collide_with_content():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(role_end=": ")
