"""Assign exact block counts to shards as a global random shuffle would, without running one.

Each tree node covers a range of shards and, for each source, a range of blocks. Its left child gets
a multivariate hypergeometric sample of those blocks and its right child gets the rest. Every shard
therefore has the same source mixture as under a uniform shuffle, and quotas are never rounded.

A node is stored as one row per bundle of sources, so row size does not grow with the number of
sources. Bundles are the leaves of a second binary tree, and each row stores the node's block count
under every branch on the ``path`` to its bundle. Sampling proceeds along that path. Rows that share
an ancestor sample there with the same counts and seed, so they agree without exchanging data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import let, make_struct
from quadloom.llm.joins import salted_lookup_join
from quadloom.session import materialize

SOURCES_PER_BUNDLE = 4096
_LEVELS_PER_STAGE = 8
_MAX_STDDEVS = 8


def assign_blocks_to_shards(
    quotas: DataFrame,
    n_shards: int,
    seed: int = 0,
    sources_per_bundle: int = SOURCES_PER_BUNDLE,
) -> DataFrame:
    """Return one row of ``source_rank``, ``block`` and ``shard`` for each block in ``quotas``.

    ``quotas`` must have ``source_rank`` and ``blocks`` columns, and is evaluated several times.
    Shard sizes differ by at most one block.
    """
    max_rank = quotas.agg(F.max("source_rank")).first()[0] or 0
    depth = (max_rank // sources_per_bundle).bit_length()
    bundle_id = F.expr(f"source_rank div {sources_per_bundle} + {1 << depth}")
    root = materialize(_bundle_quotas(quotas.withColumn("bundle", bundle_id), depth))
    nodes = root.selectExpr("*", "0L AS shard", f"{n_shards}L AS shards")
    max_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    children = _split_node(seed)
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(max_partitions, 1 << (depth + level)), "bundle", "shard"
            )
        nodes = nodes.select("bundle", F.inline(children))
    return nodes.select("shard", F.inline("quotas")).selectExpr(
        "source_rank", "explode(sequence(first, first + blocks - 1)) AS block", "shard"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` without replacement, deterministic in ``seed``.

    A single pass weights each outcome using the ratio of consecutive probabilities and selects one
    by weighted reservoir sampling. Only tails that are negligible in double precision are skipped.
    """
    size = F.greatest(population, F.lit(1))
    mean = draws * (successes / size)
    margin = _MAX_STDDEVS * (
        F.sqrt(mean * (1 - successes / size) * (1 - draws / size)) + 1
    )
    lower = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - margin))
    upper = F.least(draws, successes, F.ceil(mean + margin))

    def update_reservoir(state: Column, k: Column) -> Column:
        total = state.total + state.weight
        uniform = F.shiftrightunsigned(F.xxhash64(seed, k), 11) / float(1 << 53)
        selected = F.when(uniform * total < state.weight, k).otherwise(state.pick)
        remaining_failures = population - successes - draws + k + 1
        ratio = (successes - k) / (k + 1) * ((draws - k) / remaining_failures)
        return make_struct(weight=state.weight * ratio, total=total, pick=selected)

    initial = make_struct(weight=F.lit(1.0), total=F.lit(0.0), pick=lower)
    return F.aggregate(F.sequence(lower, upper), initial, update_reservoir).pick


def _bundle_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """Return each ``bundle`` with its ``quotas`` and ``path``; branch n has children 2n, 2n + 1."""
    quota = F.struct("source_rank", F.lit(0).cast("bigint").alias("first"), "blocks")
    bundles = (
        quotas.filter("blocks > 0")
        .groupBy("bundle")
        .agg(
            F.sort_array(F.collect_list(quota)).alias("quotas"),
            F.sum("blocks").alias("own"),
        )
    )
    branches = F.array(*(F.shiftright("bundle", height) for height in range(depth + 1)))
    bundle_branches = bundles.select(
        "bundle", "own", F.explode(branches).alias("branch")
    )
    branch_totals = bundle_branches.groupBy("branch").agg(F.sum("own").alias("blocks"))
    paths = (
        salted_lookup_join(bundle_branches, branch_totals, "branch", F.col("bundle"))
        .groupBy("bundle")
        .agg(F.sort_array(F.collect_list(F.struct("branch", "blocks"))).alias("path"))
    )
    return bundles.drop("own").join(paths, "bundle")


def _split_node(seed: int) -> Column:
    """Return a node's non-empty children, or the node itself if it covers a single shard."""
    shard, n_shards, path, quotas = map(F.col, ("shard", "shards", "path", "quotas"))
    n_left = F.shiftright(n_shards, 1)

    def set_blocks(entry: Column, count: Column) -> Column:
        return entry.withField("blocks", count)

    def subtract_blocks(entry: Column, count: Column) -> Column:
        return set_blocks(entry, entry.blocks - count)

    def skip_blocks(quota: Column, count: Column) -> Column:
        return subtract_blocks(quota, count).withField("first", quota.first + count)

    def make_node(
        start: Column, width: Column, node_path: Column, node_quotas: Column
    ) -> Column:
        node_quotas = F.filter(node_quotas, lambda quota: quota.blocks > 0)
        return make_struct(
            shard=start, shards=width, path=node_path, quotas=node_quotas
        )

    def make_children(counts: Column) -> Column:
        path_args = path, F.slice(counts, 1, F.size(path))
        quota_args = quotas, F.slice(counts, F.size(path) + 1, F.size(quotas))
        left = make_node(
            shard,
            n_left,
            F.zip_with(*path_args, set_blocks),
            F.zip_with(*quota_args, set_blocks),
        )
        remainder = F.zip_with(*path_args, subtract_blocks), F.zip_with(
            *quota_args, skip_blocks
        )
        right = make_node(shard + n_left, n_shards - n_left, *remainder)
        return F.filter(F.array(left, right), lambda child: F.size(child.quotas) > 0)

    left_blocks = F.call_function("div", path[0].blocks * n_left, n_shards)
    return let(
        _sample_block_counts(
            path, quotas, left_blocks, F.xxhash64(F.lit(seed), shard, n_shards)
        ),
        make_children,
    )


def _sample_block_counts(
    path: Column, quotas: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` blocks and return the counts per branch, followed by those per quota."""

    def sample_branch(state: Column, entry: Column) -> Column:
        is_even = entry.branch % 2 == 0
        even_blocks = F.when(is_even, entry.blocks).otherwise(
            state.population - entry.blocks
        )
        parent_seed = F.xxhash64(F.lit("fork"), seed, F.shiftright(entry.branch, 1))

        def descend(even_count: Column) -> Column:
            count = F.when(is_even, even_count).otherwise(state.room - even_count)
            return update_state(state, count, entry.blocks, count)

        return let(
            sample_hypergeometric(
                state.population, even_blocks, state.room, parent_seed
            ),
            descend,
        )

    def sample_quota(state: Column, quota: Column) -> Column:
        source_seed = F.xxhash64(seed, quota.source_rank)
        return let(
            sample_hypergeometric(
                state.population, quota.blocks, state.room, source_seed
            ),
            lambda k: update_state(
                state, k, state.population - quota.blocks, state.room - k
            ),
        )

    def update_state(
        state: Column, count: Column, population: Column, remaining: Column
    ) -> Column:
        counts = F.concat(state.counts, F.array(count))
        return make_struct(population=population, room=remaining, counts=counts)

    initial = make_struct(
        population=path[0].blocks, room=draws, counts=F.array().cast("array<bigint>")
    )
    return F.aggregate(
        quotas, F.aggregate(path, initial, sample_branch), sample_quota
    ).counts
