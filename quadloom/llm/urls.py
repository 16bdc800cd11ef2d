"""URL filtering by host and path rules and a blocklist of any size, using built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import null_to_empty, unique_column_name
from quadloom.llm.joins import MAX_BLOOM_BLOCKS, BlockedBloomFilter, salted_lookup_join
from quadloom.session import materialize

# Query parameters that track a visit and do not select content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: str | Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, credentials, ``www.``, default port, fragment, tracking parameters, index
    file, and repeated and trailing slashes. The path is URL-decoded and parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = url_path(url)
    path = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    path = F.regexp_replace(path, r"/(?=/)|/(index\.html?)?\z", "")
    query = F.regexp_extract(null_to_empty(url), r"^[^?#]*\?([^#]*)", 1)
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with ``page_id`` and ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist``. A blocked Bloom filter
    of at most ``max_blocks`` blocks rules out most pages without a shuffle. Only candidate matches
    are shuffled, into an exact hash join that eliminates false positives.

    Every row is returned, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path and is allowed; such URLs are ignored in ``blocklist``.
    """
    keys = blocklist.select(canonical_url("url").alias("key"))
    blocked_keys = materialize(keys.distinct()).dropna()
    key_col = unique_column_name(pages, "canonical")
    match_col = unique_column_name(pages, "listed")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    with_rules = parsed.withColumn("rule", _longest_matching_rule(rules)).withColumns(
        {"rule": F.col("rule.name"), "verdict": F.col("rule.verdict")}
    )
    keyed = with_rules.withColumn(
        key_col, F.when(F.isnull("rule"), canonical_url("url"))
    )
    unmatched, candidates = BlockedBloomFilter(
        blocked_keys, max_blocks=max_blocks
    ).split(keyed, F.col(key_col))
    lookup = blocked_keys.select(
        F.col("key").alias(key_col), F.lit("block").alias(match_col)
    )
    joined = salted_lookup_join(candidates, lookup, key_col, F.col("page_id"))
    return (
        unmatched.unionByName(joined, allowMissingColumns=True)
        .withColumn("verdict", F.coalesce("verdict", match_col, F.lit("allow")))
        .drop(key_col, match_col)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        host_matches = F.concat(F.lit("."), "host").endswith("." + rule.host.lower())
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    return case_expr
