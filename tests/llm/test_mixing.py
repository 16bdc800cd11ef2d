"""Tests for source mixing: target sizes, sampling and shard assignment via the splitting tree."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadloom.llm import mixing
from quadloom.llm.mixing import MixSettings, named_weights, plan_mix
from quadloom.llm.queries import source_mix, training_mix
from quadloom.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
CORPUS = [
    (n, generate_text(n, 5 + n % 23), ["big", "big", "é", "Z", "", None][n % 6])
    for n in range(600)
]


def expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = weights.keys() - capped.keys()
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        words_per_weight = remaining_budget / sum(map(weights.get, uncapped))
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if words_per_weight * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weights[name] for name in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(report, rows):
    by_source = defaultdict(list)
    for doc_id, text, source in rows:
        by_source[source].append((report[doc_id], len(split_words(text))))
    sizes = {
        source: sum(size for _, size in docs) for source, docs in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        docs = by_source[source]
        for row, size in docs:
            assert (row["size"], row.source_size) == (size, sizes[source])
            assert row.target == pytest.approx(float(target))
            assert row.taken in (0, size, 2 * size)
        assert (
            abs(sum(row.taken for row, _ in docs) - target)
            <= max(size for _, size in docs) / 2
        )


def test_sample_data_mix_meets_targets(spark, sample):
    report = {row.doc_id: row for row in source_mix(spark, sample).collect()}
    assert_meets_targets(
        report, read_rows(sample, "documents", "doc_id", "text", "source")
    )


def test_mix_is_deterministic_across_partitioning_and_join_strategy(
    spark, monkeypatch, capsys
):
    rows = CORPUS + [(700, None, "wordless"), (701, " ", "big")]
    report = training_mix(create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)).report()
    baseline = {row.doc_id: row for row in report.collect()}
    assert_meets_targets(baseline, rows)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    rerun_report = training_mix(
        create_df(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(3)
    ).report()
    assert {row.doc_id: row for row in rerun_report.collect()} == baseline
    report.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_shards_are_balanced_mixed_and_shuffled(spark):
    docs = create_df(spark, CORPUS, SOURCED_DOCUMENTS_SCHEMA)
    settings = MixSettings(share=0.8, max_epochs=3, block_words=40, blocks_per_shard=40)
    mix = plan_mix(docs, named_weights({"big": 1, None: 1}), settings)
    shards = defaultdict(list)
    for row in mix.apply(docs, "draw").collect():
        shards[row.draw.shard].append(row)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in shards.values()
    ]
    assert len(shards) == 5 and max(word_counts) < 1.25 * min(word_counts)
    for rows in shards.values():
        assert {row.source for row in rows} == {"big", None}
        assert rows == sorted(rows, key=lambda row: row.draw.position)
    sample_counts = Counter(
        (row.doc_id, row.draw.epoch) for rows in shards.values() for row in rows
    )
    assert set(sample_counts.values()) == {1}


def test_sampling_edge_case_rows_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_df(
            spark,
            [(*row, None) for row in make_edge_case_documents()],
            SOURCED_DOCUMENTS_SCHEMA,
        )
    )
    mixed = plan_mix(
        docs, named_weights({None: 1}), MixSettings(share=5, max_epochs=2)
    ).apply(docs)
    assert mixed.columns == docs.columns
    non_blank_rows = [row for row in make_edge_case_documents() if split_words(row[1])]
    assert to_multiset(mixed.select("doc_id", "text").collect()) == to_multiset(
        non_blank_rows * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, rows):
    report = (
        training_mix(create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
        .report()
        .collect()
    )
    assert [(row.target, row.taken) for row in report] == [(0, 0)] * len(rows)


def test_ranks_and_caps_many_sources_across_partitions(spark, many_tasks):
    rows = [
        (n, "word " * (1 + n * n % 37), f"site-{n}" if n % 3 else None)
        for n in range(7500)
    ]
    mix = training_mix(create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
    assert len(mix.sources.inputFiles()) > 1
    assert_meets_targets({row.doc_id: row for row in mix.report().collect()}, rows)


@pytest.mark.parametrize("sources_per_bundle", [1, 2, 1024])
def test_assigns_each_block_once_with_random_shuffle_variance(
    spark, sources_per_bundle
):
    quotas = [12_000, 0, 17_999, 1, 7]
    num_shards = 300
    quotas_df = create_df(spark, enumerate(quotas), "source_rank int, blocks bigint")
    assignments = assign_blocks_to_shards(
        quotas_df, num_shards, sources_per_bundle=sources_per_bundle
    )
    ranks, blocks, shard_ids = (column.to_numpy() for column in assignments.toArrow())
    assert sorted(zip(ranks, blocks)) == [
        (r, b) for r, n in enumerate(quotas) for b in range(n)
    ]
    assert (
        set(np.bincount(shard_ids)) == {100, 101} and shard_ids.max() == num_shards - 1
    )
    assert np.bincount(shard_ids[ranks == 0]).var() == pytest.approx(
        100 * 0.4 * 0.6, rel=0.25
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(num_samples, *params):
        literals = (F.lit(param).cast("bigint") for param in params)
        samples = spark.range(num_samples).select(
            sample_hypergeometric(*literals, F.col("id"))
        )
        return samples.toArrow()[0].to_numpy()

    expected_pmf = [
        math.comb(7, k) * math.comb(13, 12 - k) / math.comb(20, 12) for k in range(8)
    ]
    assert np.bincount(draw_samples(40_000, 20, 7, 12)) / 40_000 == pytest.approx(
        expected_pmf, abs=0.01
    )
    large_population_samples = draw_samples(40, 4 * 10**9, 10**9, 2 * 10**9)
    assert large_population_samples.mean() == pytest.approx(5e8, abs=1e4)
    assert large_population_samples.std() == pytest.approx(13_693, rel=0.4)
    high_success_samples = draw_samples(400, 10**9, 10**9 - 2, 5 * 10**8)
    assert np.bincount(5 * 10**8 - high_success_samples) / 400 == pytest.approx(
        [0.25, 0.5, 0.25], abs=0.1
    )
