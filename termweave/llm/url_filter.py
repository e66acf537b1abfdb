"""URL allowlist and blocklist filtering using only DataFrame functions.

A rule is a host and a path prefix, concatenated into a canonical form. Each URL is expanded into
the few canonical forms that a matching rule could have. A blocked Bloom filter discards nearly all
of these candidates within the row. Rows with no remaining candidate skip the join, and the others
are joined to the rules on their longest form. A small rule list therefore needs no shuffle, and one
that is too large to broadcast shuffles only the URLs that pass the filter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, get, inline, lit, posexplode, struct

from termweave.llm.tasks import quote_identifiers, exclude_column_names
from termweave.scaling import Sized, checkpoint, lookup, sized

# A block is a cache line of eight 64-bit words, and a key sets one bit in each.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_BLOCKS_PER_PAGE = 1024
_VERDICTS = ("allow", "block")


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame from (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    keep: Sequence[str] = ("page_id",),
    bits_per_rule: int = 16,
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` of ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased, and the path continues up to ``?`` or ``#``. ``rules`` has ``verdict`` (allow or
    block), ``host`` and ``path``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``. The Bloom filter is
    capped at ``max_filter_bytes``; extra false positives reach the join but do not affect results.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    rows are preserved. A rule listed with both verdicts blocks, and a null rule path is treated as
    empty. A rule is ignored if it lacks a host or a known verdict, or has a non-empty path that
    does not start with a slash. Very long URLs are not truncated, and the number of forms is
    bounded regardless of URL length. Other columns are ignored, and empty input gives empty output.
    """
    if default not in _VERDICTS:
        raise ValueError(f"default must be one of {_VERDICTS}")
    result_cols = ["host", "path", "rule", "verdict"]
    keep_cols = exclude_column_names(keep, result_cols)
    # Alias the passthrough columns by position to avoid collisions with intermediate columns.
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    urls = pages.selectExpr(
        *quote_identifiers(keep_cols),
        _ascii_lower("coalesce(regexp_extract(url, '://([^/?#]*)'), '')"),
        "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)'), '')",
    ).toDF(*keep_aliases, "host", "path")
    rule_set = _canonical_rules(rules)
    n_bytes = min(rule_set.n_rows * bits_per_rule / 8, max_filter_bytes)
    n_blocks = max(1, math.floor(n_bytes / _BLOCK_BYTES))
    probed = apply_bloom_filter(
        _with_canonical_forms(urls, rule_set), rule_set.frame, n_blocks
    )
    verdicts = rule_set.narrowed(rule_set.frame.select("rule", "verdict"))
    labeled = _with_longest_matching_rule(
        probed.where("size(forms) > 0"), verdicts
    ).unionByName(probed.where("size(forms) = 0"), allowMissingColumns=True)
    return (
        labeled.fillna({"verdict": default})
        .select(*keep_aliases, *result_cols)
        .toDF(*keep_cols, *result_cols)
    )


def apply_bloom_filter(urls: DataFrame, rules: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``urls`` with only the ``forms`` that pass a blocked Bloom filter of ``rules``."""

    def block_index_sql(key: str) -> str:
        return f"int(pmod(xxhash64({key}), {n_blocks}))"

    def bit_mask_sql(key: str, word_index: int | str) -> str:
        return f"shiftleft(1L, hash({word_index}, {key}))"

    word_indices = range(_BLOCK_WORDS)
    word_exprs = (f"{bit_mask_sql('rule', i)} AS w{i}" for i in word_indices)
    rule_masks = rules.selectExpr(f"{block_index_sql('rule')} AS block", *word_exprs)
    empty_blocks = rules.sparkSession.range(n_blocks).selectExpr(
        "int(id)", *("0L" for _ in word_indices)
    )
    blocks = checkpoint(
        rule_masks.union(empty_blocks)
        .groupBy("block")
        .agg(array(*(bit_or(f"w{i}") for i in word_indices)).alias("words"))
        .groupBy(F.expr(f"block DIV {_BLOCKS_PER_PAGE} AS page"))
        .agg(F.expr("sort_array(collect_list(struct(block, words))).words AS blocks"))
        .agg(F.expr("flatten(sort_array(collect_list(struct(page, blocks))).blocks)"))
    )
    # Reference the filter only once, so Spark reads it in place instead of copying it per row.
    unset_words = f"filter(blocks[{block_index_sql('form')}], (word, n) -> (word & {bit_mask_sql('form', 'n')}) = 0)"
    candidates = F.expr(f"filter(forms, form -> size({unset_words}) = 0)")
    return (
        urls.withColumn("blocks", blocks.scalar())
        .withColumn("forms", candidates)
        .drop("blocks")
    )


def _with_longest_matching_rule(candidates: DataFrame, verdicts: Sized) -> DataFrame:
    """Add ``rule``, the first of each row's ``forms`` found in ``verdicts``, and its ``verdict``.

    The first form nearly always matches. Only rows where it is a false positive are materialized.
    """
    with_first_form = candidates.withColumn("rule", get("forms", 0))
    joined = lookup(with_first_form, verdicts, ["rule"], "left", "shuffle_hash")
    matched = joined.where("verdict IS NOT NULL")
    unmatched = sized(joined.where("verdict IS NULL").select(*candidates.columns))
    if not unmatched.n_rows:
        return matched
    forms = unmatched.frame.select(
        "host", "path", posexplode("forms").alias("nth", "rule")
    )
    best_matches = sized(
        lookup(forms.distinct(), verdicts, ["rule"], strategy="shuffle_hash")
        .groupBy("host", "path")
        .agg(F.expr("min(struct(nth, rule, verdict)) AS best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return matched.unionByName(
        lookup(unmatched.frame, best_matches, ["host", "path"], "left")
    )


def _canonical_rules(rules: DataFrame) -> Sized:
    """Normalize and deduplicate rules, collecting distinct host label counts and path lengths."""
    valid_rules = rules.selectExpr(
        "verdict", f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path"
    ).where(
        f"verdict IN {_VERDICTS} AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    return sized(
        valid_rules.groupBy(
            F.expr("concat(host, path) AS rule"),
            F.expr("size(split(host, '[.]')) AS n_labels"),
            F.expr("length(path) AS path_length"),
        ).agg(F.expr("max(verdict) AS verdict")),
        label_counts="array_join(collect_set(n_labels), ',')",
        path_lengths="array_join(collect_set(path_length), ',')",
    )


def _with_canonical_forms(urls: DataFrame, rules: Sized) -> DataFrame:
    """Add ``forms``, each URL's host suffixes combined with its path prefixes, longest first.

    Only host label counts and path lengths that occur in ``rules`` are used.
    """

    def lengths_up_to_sql(totals_key: str, upper_bound: str) -> str:
        lengths = f"CAST(array({rules.totals[totals_key] or ''}) AS array<int>)"
        return f"filter({lengths}, n -> n <= {upper_bound})"

    label_counts = lengths_up_to_sql(
        "label_counts", "length(host) - length(replace(host, '.', '')) + 1"
    )
    domains = f"transform({label_counts}, n -> substring_index(host, '.', -n))"
    form = "struct(length(domain) + n, length(domain), domain || left(path, n) AS form)"
    domain_forms = (
        f"transform({lengths_up_to_sql('path_lengths', 'length(path)')}, n -> {form})"
    )
    forms = f"flatten(transform({domains}, domain -> {domain_forms}))"
    return urls.withColumn("forms", F.expr(f"sort_array({forms}, false).form"))


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
