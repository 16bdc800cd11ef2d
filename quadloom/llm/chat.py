"""Render conversations as round-trip-validated training text using built-in Spark functions.

Turns are first rendered unescaped. If parsing does not recover the original turns, the conflicting
ones are escaped until each round-trips, and the concatenated text is parsed and validated again.
The loss mask is derived by parsing the final text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import (
    array_sum,
    let,
    null_to_empty,
    make_struct,
    cumulative_sum,
)
from quadloom.llm.joins import BlockedBloomFilter, salted_lookup_join
from quadloom.llm.ranking import with_rank
from quadloom.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template with the grammar ``(role_start role role_end text turn_end)*``.

    Roles and texts must not contain any of the ``controls``, and every marker must contain one. A
    control string is escaped by inserting a backslash after its first character, and an already
    escaped one gains another: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``. Other
    backslashes are unchanged.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in self.markers
        ):
            raise ValueError("every marker must hold a control string")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_control(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside_control(r"\\"), "")

    def render(self, role: Column, text: Column) -> Column:
        role_start, role_end, turn_end = map(F.lit, self.markers)
        return F.concat(role_start, role, role_end, text, turn_end)

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of ``role`` and ``text`` structs; null if it is malformed."""

        def contains_control(turn: Column) -> Column:
            checks = (
                field.contains(control)
                for field in (turn.role, turn.text)
                for control in self.controls
            )
            return reduce(or_, checks)

        def validate_and_unescape(turns: Column) -> Column:
            rerendered = F.transform(
                turns, lambda turn: self.render(turn.role, turn.text)
            )
            has_control = F.exists(turns, contains_control)
            unescaped = F.transform(
                turns,
                lambda turn: _turn_struct(
                    self.unescape(turn.role), self.unescape(turn.text)
                ),
            )
            return F.when(
                (F.array_join(rerendered, "") == formatted) & ~has_control, unescaped
            )

        return let(self._scan(formatted), validate_and_unescape)

    def text_spans(self, formatted: Column, roles: tuple[str, ...]) -> Column:
        """Return the ``start`` and exclusive ``end``, in code points, of each text by ``roles``."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.turn_end)
            span = make_struct(start=end - F.length(turn.text), end=end)
            return F.when(self.unescape(turn.role).isin(*roles), span)

        def find_spans(turns: Column) -> Column:
            lengths = F.transform(
                turns, lambda turn: F.length(self.render(turn.role, turn.text))
            )
            return F.array_compact(
                F.zip_with(turns, cumulative_sum(lengths), build_span)
            )

        return let(self._scan(formatted), find_spans)

    def _scan(self, formatted: Column) -> Column:
        """Extract contiguous turns from the start of the text, without unescaping them."""
        role_start, role_end, turn_end = map(re.escape, self.markers)
        turn_pattern = F.lit(rf"(?s)\G{role_start}(.*?){role_end}(.*?){turn_end}")
        roles, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(roles, texts, _turn_struct)

    def _inside_control(self, pattern: str) -> str:
        """Build a regex matching ``pattern`` right after a control string's first character.

        The control string may already be escaped.
        """
        lookarounds = (
            rf"(?<={re.escape(control[0])}{pattern})(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"{pattern}(?:{'|'.join(lookarounds)})"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Returns ``conv_id``, ``part``, ``section``, ``formatted``, ``loss_spans`` (the text spans of
    ``loss_roles``) and ``n_escaped`` (the number of escaped turns). A part covers
    ``turns_per_part`` consecutive turn numbers. If duplicate turn numbers push it over that many
    turns, it is split into sections numbered from 0, so no task collects an unbounded conversation.
    Concatenating a conversation's rows in part and section order gives its full text.

    A null role or text is treated as empty. Every row is a turn; duplicates are kept. Ties on turn
    number are broken by role and text, rows with a null turn number form a final part whose
    ``part`` is null, and rows with a null ``conv_id`` form one conversation. The job fails rather
    than emit text that does not round-trip, which only happens with self-overlapping markers.
    """
    turn_number = F.col("turn").cast("bigint")
    keyed_df = turns_df.select(
        F.struct("conv_id", F.floor(turn_number / turns_per_part).alias("part")).alias(
            "key"
        ),
        turn_number.alias("turn"),
        _turn_struct(null_to_empty("role"), null_to_empty("text")).alias("source"),
    )
    return (
        _assign_sections(keyed_df, turns_per_part)
        .groupBy("key.conv_id", "key.part", "section")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "source"))).source.alias(
                "sources"
            )
        )
        .withColumn("rendered", _format_turns(template, F.col("sources")))
        .select("conv_id", "part", "section", "rendered.*")
        .withColumn("loss_spans", template.text_spans(F.col("formatted"), loss_roles))
    )


def fingerprint_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and fingerprint formatted conversations to audit an export.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a line feed, and
    ``loss_sha256`` hashes the unescaped text under the loss mask. Single-part conversations are
    hashed before the shuffle. SHA-256 digests cannot be merged, so multipart conversations are
    first collected into one row.
    """
    formatted = F.col("formatted")

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def compute_digest(turns_text: Column, loss_text: Column) -> Column:
        return make_struct(
            turns=F.sha2(turns_text, 256),
            chars=F.length(loss_text),
            loss=F.sha2(loss_text, 256),
        )

    key = F.struct("conv_id")
    multipart_keys_df = materialize(
        parts_df.groupBy(key.alias("key")).count().filter("count > 1")
    )
    parsed_df = (
        BlockedBloomFilter(multipart_keys_df)
        .mark(parts_df, key, "maybe_longer")
        .withColumn("turns", template.parse(formatted))
        .withColumn(
            "loss", F.array_join(F.transform("loss_spans", extract_span_text), "")
        )
    )
    texts = F.array_join(F.transform("turns", serialize_turn), ""), F.col("loss")
    sort_key = F.struct(F.isnull("part"), "part", "section")
    chunk = make_struct(place=sort_key, turns=texts[0], loss=texts[1])
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.max(F.when(~F.col("maybe_longer"), compute_digest(*texts))).alias("digest"),
        F.sort_array(F.collect_list(F.when(F.col("maybe_longer"), chunk))).alias(
            "pieces"
        ),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    multipart_digest = compute_digest(
        F.array_join("pieces.turns", ""), F.array_join("pieces.loss", "")
    )
    return conversations_df.withColumn(
        "digest", F.coalesce("digest", multipart_digest)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "digest.turns AS turns_sha256",
        "bigint(digest.chars) AS loss_chars",
        "digest.loss AS loss_sha256",
        "formatted_chars",
        "n_escaped",
    )


def _assign_sections(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``section``, splitting each ``key``'s ordered turns into chunks of ``max_turns``."""
    default_section = {"section": F.lit(0).cast("bigint")}
    oversized_keys_df = materialize(
        turns_df.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    if oversized_keys_df.isEmpty():
        return turns_df.withColumns(default_section)
    within_limit_df, candidates_df = BlockedBloomFilter(oversized_keys_df).split(
        turns_df, F.col("key")
    )
    # Use the input partition ID as the final sort key so even identical turns spread across tasks.
    candidates_df = candidates_df.withColumn("origin", F.spark_partition_id())
    ranked_df = with_rank(candidates_df, "rank", "key", "turn", "source", "origin")
    min_ranks_df = ranked_df.groupBy("key").agg(F.min("rank").alias("first"))
    sectioned_df = salted_lookup_join(
        ranked_df, min_ranks_df, "key", F.col("rank")
    ).selectExpr(*turns_df.columns, f"(rank - first) div {max_turns} AS section")
    return within_limit_df.withColumns(default_section).union(sectioned_df)


def _format_turns(template: ChatTemplate, source_turns: Column) -> Column:
    """Return ``formatted`` text that round-trips to ``source_turns``, and the ``n_escaped`` count."""
    unescaped = F.transform(
        source_turns, lambda turn: template.render(turn.role, turn.text)
    )
    escaped = F.transform(
        source_turns, lambda turn: _render_lossless_turn(template, turn)
    )

    def join_and_validate(rendered: Column) -> Column:
        escaped_flags = F.zip_with(
            rendered, unescaped, lambda left, right: (left != right).cast("int")
        )

        def validate_round_trip(formatted: Column) -> Column:
            result = make_struct(
                formatted=formatted, n_escaped=array_sum(escaped_flags)
            )
            return F.when(template.parse(formatted) == source_turns, result)

        return let(F.array_join(rendered, ""), validate_round_trip)

    error_message = F.format_string("conversation %s does not parse back", "conv_id")
    candidates = (let(rendered, join_and_validate) for rendered in (unescaped, escaped))
    return F.coalesce(*candidates, F.raise_error(error_message))


def _render_lossless_turn(template: ChatTemplate, turn: Column) -> Column:
    """Render a turn with the minimum escaping needed for it to round-trip through the parser."""
    role, text = turn.role, turn.text
    candidates = (
        template.render(role, text),
        template.render(role, template.escape(text)),
        template.render(template.escape(role), template.escape(text)),
    )

    def validate_round_trip(rendered: Column) -> Column:
        return F.when(template.parse(rendered) == F.array(turn), rendered)

    return F.coalesce(
        *(let(candidate, validate_round_trip) for candidate in candidates)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return make_struct(role=role, text=text)
