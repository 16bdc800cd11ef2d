"""Test near-duplicate grouping against an all-pairs reference and sketches against theory."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadloom.llm import hyperminhash, near_duplicates
from quadloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quadloom.llm.queries import near_duplicate_groups
from quadloom.llm.shingles import Similarity
from quadloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    replace_words,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_tables_equal

STRICT_SIMILARITY = Similarity(shingle_words=3, percent=85)


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(rows, similarity):
    shingle_sets = {
        doc_id: get_shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    group_ids, inverted_index = {}, defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        linked_groups = {doc_id} | {
            group_ids[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= similarity.percent
            * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
        group_ids[doc_id] = doc_id
        group_ids = {
            key: min(linked_groups) if label in linked_groups else label
            for key, label in group_ids.items()
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in group_ids.items()
    ]


def make_adversarial_corpus():
    """Build a corpus with near-threshold variants, a long chain, a shared passage and borderline pairs."""
    rng = random.Random(4)
    base = generate_text("base", 120)
    passage = generate_text("passage", 90)
    texts = [
        replace_words(base, rng.sample(range(120), rng.randint(2, 5)))
        for _ in range(150)
    ]
    texts += [
        replace_words(generate_text("chain", 200), range(0, 4 * step, 4))
        for step in range(0, 50, 4)
    ]
    texts += [f"{passage} {generate_text(n, 25)}" for n in range(80)]
    texts += [f"{passage} {generate_text(n, 24)} tail" for n in range(0, 80, 9)]
    texts += [
        generate_text("in", 102),
        generate_text("in", 87),
        generate_text("out", 102),
        generate_text("out", 86),
    ]
    texts += [generate_text("copy", 40)] * 100
    texts += ["a b", "A  B", "a b c", "é", "É", "", "", None, "a " * 9, "a a a"]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_sample_groups_match_all_pairs_reference(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    groups_df = near_duplicate_groups(spark, sample)
    assert to_multiset(groups_df.collect()) == to_multiset(
        expected_groups(rows, STRICT_SIMILARITY)
    )
    assert_tables_equal(
        groups_df.toArrow(), run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample, "documents")
    )


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 5_000])
def test_groups_are_independent_of_block_size(spark, block_shingles):
    rows = make_adversarial_corpus()
    groups_df = group_near_duplicates(
        create_df(spark, rows), STRICT_SIMILARITY, block_shingles
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        expected_groups(rows, STRICT_SIMILARITY)
    )


def test_near_duplicates_and_shared_passage_scale_linearly(spark, monkeypatch):
    row_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    texts = [f"{generate_text('hot', 100)} copy{n}" for n in range(1500)]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(n, 30)}" for n in range(1500)
    ]
    groups_df = group_near_duplicates(
        create_df(spark, enumerate(texts)), STRICT_SIMILARITY, block_shingles=20_000
    )
    assert groups_df.filter("kept").count() == 1501 and sum(row_counts) < 4 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_near_duplicate = replace_words(
        generate_text("long", 40_000), range(0, 40_000, 100)
    )
    duplicate_rows = [
        (None, generate_text("first", 60)),
        (2000, long_near_duplicate),
        (901, ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, make_edge_case_documents() + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(make_edge_case_documents()) - {(904, " ONE\n")}
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []


def sketches(*hash_sets):
    return hyperminhash.sketch_sets(
        np.concatenate(list(map(np.sort, hash_sets))), list(map(len, hash_sets))
    )


@pytest.mark.parametrize("size", [30, 1000, 100_000])
def test_jaccard_estimates_are_unbiased(size):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(40):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left, right = sketches(hashes[size // 10 :], hashes[: -size // 10])
        set_size = size - size // 10
        estimates += [
            hyperminhash.estimate_jaccard(
                left, set_size, right[None], np.array([set_size])
            )[0]
        ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize("size", [200, 5000])
def test_register_collisions_match_expected_count(size):
    registers = sketches(
        *np.random.default_rng(0).integers(0, 2**64, (400, size), np.uint64)
    )
    collisions = (registers[:200, None] == registers[200:]) & (registers[200:] > 0)
    expected = hyperminhash.expected_collisions(size, np.array([size]))[0]
    assert collisions.sum(axis=2).mean() == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize("size", [20, 100, 2000])
def test_lsh_band_match_rate_follows_theory_even_for_small_sets(size):
    rng, (num_bands, band_width) = np.random.default_rng(0), hyperminhash.choose_bands(
        0.85, 1e-5
    )
    unions = rng.integers(0, 2**64, (500, size), np.uint64)
    full_sketches, subset_sketches = (
        sketches(*hash_sets) for hash_sets in (unions, unions[:, : size * 85 // 100])
    )
    matches = np.equal(
        *(
            hyperminhash.band_keys(registers, num_bands, band_width)
            for registers in (full_sketches, subset_sketches)
        )
    )
    assert matches.any(axis=1).all() and matches.mean() == pytest.approx(
        0.85**band_width, abs=0.02
    )
