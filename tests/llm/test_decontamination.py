"""Tests for decontamination against a brute-force alignment check. The benchmark is synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
import regex

from quadloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from quadloom.llm.queries import benchmark_contamination
from quadloom.operators import joins
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    replace_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM = generate_text("item", 30)


def extract_terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def has_overlap(text, item):
    matches = np.array(extract_terms(text))[:, None] == np.array(extract_terms(item))
    diagonals = (
        matches.diagonal(offset) for offset in range(1 - len(matches), matches.shape[1])
    )
    return any(
        np.convolve(diagonal, np.ones(13)).max() >= 11
        for diagonal in diagonals
        if diagonal.sum() >= 11
    )


def get_flagged_item_ids(spark, texts, items):
    benchmark = create_df(spark, enumerate(items), ITEMS_SCHEMA)
    result = flag_contaminated(create_df(spark, enumerate(texts)), benchmark)
    return [row.item_ids for row in result.orderBy("doc_id").collect()]


def test_detects_passage_with_any_two_substitutions(spark):
    passage = " ".join(BENCHMARK_ITEM.split()[5:18])
    texts = [
        replace_words(passage, positions) for positions in combinations(range(13), 2)
    ]
    assert get_flagged_item_ids(
        spark, [*texts, replace_words(passage, [0, 1, 2])], [BENCHMARK_ITEM]
    ) == [[0]] * 78 + [[]]


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_ROWS])
def test_matches_brute_force_on_perturbed_passages(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rng = random.Random(5)
    items = [generate_text(f"item {n}", 14 + 5 * n) for n in range(4)]
    texts = []
    for i in range(200):
        words = rng.choice(items).split()[rng.randrange(5) :][: rng.randint(9, 20)]
        perturbed = replace_words(
            " ".join(words), rng.sample(range(len(words)), rng.randrange(5))
        )
        texts.append(
            f"{generate_text(i, i % 9)} {perturbed.upper()}, {generate_text(-i, i % 7)}"
        )
    expected = [
        [n for n, item in enumerate(items) if has_overlap(text, item)] for text in texts
    ]
    assert (
        get_flagged_item_ids(spark, texts, items) == expected
        and 40 < sum(map(bool, expected)) < 160
    )


def test_short_items_require_full_match_and_matches_do_not_span_documents(spark):
    short_item = generate_text("short", 8)
    words = BENCHMARK_ITEM.split()
    texts = [f"so {short_item}.", replace_words(short_item, [7]), "yes"]
    texts += [" ".join(words[:9]), " ".join(words[9:18])]
    docs = create_df(spark, enumerate(texts)).coalesce(1)
    overlaps = find_overlaps(
        docs,
        create_df(spark, enumerate([BENCHMARK_ITEM, short_item, "yes"]), ITEMS_SCHEMA),
    ).collect()
    assert [(row.key.doc_id, *row[1:]) for row in overlaps] == [(0, 1, 1, 9)]


def test_edge_case_rows_are_checked_independently(spark):
    contaminated_rows = [
        (911, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        *[(5, f"{generate_text(5, 50_000)}\n{BENCHMARK_ITEM}")] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, make_edge_case_documents() + contaminated_rows)
    )
    items = with_conflicting_columns(
        create_df(
            spark, [(None, BENCHMARK_ITEM)] * 2 + [(1, None), (2, "")], ITEMS_SCHEMA
        )
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id", "text").collect()) == to_multiset(
        make_edge_case_documents()
    )
    flags = flag_contaminated(docs, items).select("doc_id", "contaminated").collect()
    assert to_multiset(flags) == to_multiset(
        (row[0], row in contaminated_rows)
        for row in make_edge_case_documents() + contaminated_rows
    )


def test_empty_tables(spark):
    assert get_flagged_item_ids(
        spark, [], [BENCHMARK_ITEM]
    ) == [] and get_flagged_item_ids(spark, [BENCHMARK_ITEM], []) == [[]]


def test_finds_full_item_matches_in_sample_data(spark, sample):
    def read_normalized_texts(table, id_col):
        return [
            (row_id, " ".join(extract_terms(text)))
            for row_id, text in read_rows(sample, table, id_col, "text")
        ]

    items = read_normalized_texts("benchmark", "item_id")
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    actual = {
        row.doc_id: row.item_ids
        for row in benchmark_contamination(spark, sample).collect()
    }
    assert actual == expected and any(actual.values())


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="escape"):
        SpacedSeeds(masks=("1111111",))


def test_passage_shared_by_many_items_drops_only_matching_documents(spark):
    passage = generate_text("instruction", 20)
    items = [(n, f"{passage} {generate_text(n, 15)}") for n in range(300)]
    rows = [
        (n, f"{generate_text(-n, 30)} {passage if n % 3 == 0 else ''}")
        for n in range(1000, 1090)
    ]
    clean_docs = drop_contaminated(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert to_multiset(clean_docs.collect()) == to_multiset(
        row for row in rows if row[0] % 3
    )
