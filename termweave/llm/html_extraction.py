"""Extract the main text of web pages by removing each host's template.

1. Parse pages into blocks and shuffle them once by host, salting large hosts into several parts.
2. Build a suffix array over each part's concatenated token streams to find candidates: long
   substrings shared by many of its pages.
3. Count the candidates across all parts. A substring found in a given fraction of a host's pages
   reaches that fraction in at least one part, so the template is exact regardless of the salting.
4. Drop the blocks covered by the template and keep the runs of unique blocks.

Repetition cannot identify reader comments, one-off ads or the template of a single-page host, so
the remaining blocks are also filtered by their markup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from termweave.llm.html_blocks import Zone, page_blocks
from termweave.llm.page_streams import PageStream
from termweave.llm.ragged import RaggedArray
from termweave.llm.segments import decode_segments
from termweave.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_groups,
    quote_identifiers,
    exclude_column_names,
)
from termweave.scaling import Sized, lookup, sized
from termweave.scaling.settings import task_count

_BLOCKS_SCHEMA = (
    "blocks array<struct<text: string, tag: string, zone: tinyint, is_link: boolean>>"
)
_RESULT_SCHEMA = "text string, n_blocks long, n_repeated long, n_declared long"
_HOST_HASH_SQL = "xxhash64(lower(coalesce(regexp_extract(url, '://([^/?#]*)'), '')))"
# Size parts so that a candidate must appear on this many pages, or every substring would qualify.
_PAGES_PER_PROPOSAL = 3


@dataclass(frozen=True)
class RepeatThreshold:
    """Minimum fraction (``share``) and count (``pages``) of a host's pages with a substring."""

    share: float
    pages: int

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1 or self.pages < 2:
            raise ValueError(
                "a repeat takes a positive share of the pages, and two or more"
            )

    @property
    def sql_test(self) -> str:
        return f"n_holders >= {self.pages} AND n_holders >= {float(self.share)!r}D * n_pages"


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    template_threshold: RepeatThreshold = RepeatThreshold(0.05, 2),
    article_threshold: RepeatThreshold = RepeatThreshold(0.8, 5),
    keep: Sequence[str] = ("page_id", "url"),
    part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` of ``html``, with blocks joined by two LFs.

    A host's template consists of all substrings of ``min_tokens`` words and tags whose page
    frequency meets ``template_threshold``. A block is dropped if the template covers more than half
    of its words. Because articles quote each other, a block inside an ``article`` or ``main``
    element is dropped only if it is fully covered by substrings that also meet
    ``article_threshold``. A page that would lose all its content is treated as a duplicate and
    keeps the blocks shared by the fewest pages.

    Remaining blocks are dropped if their markup identifies them as boilerplate: menus, page
    headers, footers, sidebars, notices, ads, forms and comments. If an article remains, or failing
    that a main element, only its blocks are kept; otherwise all blocks that are not mostly links
    are kept. Blocks are never split. Of a page's ``n_blocks``, ``n_repeated`` were dropped as
    template and ``n_declared`` because of their markup.

    Null or empty HTML gives empty text. Pages with no host in ``url`` are grouped as one host. Ids
    may be null. Duplicate rows each count as a page and get identical results. Each page is
    processed whole, using about 30 bytes of memory per byte of text. A task holds a few parts of
    about ``part_bytes`` each, or 3 / ``template_threshold.share`` pages if that is larger; part
    size does not affect the result. Result columns replace ``keep`` columns of the same name, other
    columns are ignored, and empty input gives empty output.
    """
    if min_tokens < 1:
        raise ValueError("min_tokens must be positive")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep_cols = exclude_column_names(keep, result_schema.names)
    # Alias ``keep_cols`` by position so they cannot collide with temporary columns.
    keep_aliases = [f"kept_{n}" for n in range(len(keep_cols))]
    input_df = pages.selectExpr(
        *quote_identifiers(keep_cols),
        _HOST_HASH_SQL,
        "binary(coalesce(html, ''))",
        "url",
    ).toDF(*keep_aliases, "host", "html", "url")
    host_sizes = _compute_host_sizes(
        input_df, part_bytes, math.ceil(_PAGES_PER_PROPOSAL / template_threshold.share)
    )
    n_shards = max(
        task_count(pages.sparkSession), host_sizes.totals["html_bytes"] // part_bytes
    )
    shard_expr = f"pmod(pmod(host, {n_shards}) + part, {n_shards}) AS shard"
    # All three steps below group the same plan, so they share one shuffle and one parse.
    parsed_df = _parse_html(
        _salt_by_host(input_df, host_sizes).selectExpr(
            *keep_aliases, shard_expr, "host", "n_parts", "html"
        )
    )

    def replicate_to_parts(df: DataFrame) -> DataFrame:
        exploded_df = df.selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS part")
        return exploded_df.selectExpr("* EXCEPT (part)", shard_expr)

    candidates_df = map_groups(
        "shard",
        [parsed_df],
        lambda part: _find_template_candidates(part, min_tokens, template_threshold),
        "repeat long, host long, n_parts long",
    )
    counts_df = map_groups(
        "shard",
        [parsed_df, replicate_to_parts(candidates_df.distinct())],
        lambda part, candidates: _count_candidate_pages(part, candidates, min_tokens),
        "repeat long, host long, n_parts long, n_holders long, n_pages long",
    )
    repeats_df = (
        counts_df.groupBy("repeat", "host", "n_parts")
        .agg(expr("sum(n_holders) AS n_holders"), expr("sum(n_pages) AS n_pages"))
        .where(template_threshold.sql_test)
        .selectExpr("* EXCEPT (n_pages)", f"{article_threshold.sql_test} AS everywhere")
    )
    extracted_df = map_groups(
        "shard",
        [parsed_df, replicate_to_parts(repeats_df)],
        lambda part, repeats: (
            *part.select(keep_aliases).columns,
            *_strip_boilerplate(part, repeats, min_tokens),
        ),
        StructType([*parsed_df.schema.fields[: len(keep_cols)], *result_schema.fields]),
    )
    return extracted_df.toDF(*keep_cols, *result_schema.names)


def _compute_host_sizes(df: DataFrame, part_bytes: int, min_part_pages: int) -> Sized:
    """Compute ``n_parts`` per host and total ``html_bytes``. Single-part hosts share one row."""
    n_parts = f"greatest(1L, least(ceil(html_bytes / {part_bytes}), n_pages DIV {min_part_pages}))"
    return sized(
        df.groupBy("host")
        .agg(expr("count(1) AS n_pages"), expr("sum(length(html) + 64L) AS html_bytes"))
        .groupBy(
            expr(f"if({n_parts} > 1, host, NULL) AS host"),
            expr(f"{n_parts} AS n_parts"),
        )
        .agg(expr("sum(html_bytes) AS html_bytes")),
        html_bytes="coalesce(sum(html_bytes), 0)",
    )


def _salt_by_host(df: DataFrame, host_sizes: Sized) -> DataFrame:
    """Add the host's ``n_parts`` and a hashed salt, ``part``, that also spreads duplicate HTML."""
    row_key = struct(*df.drop("html").columns).cast("string")
    return (
        lookup(df, host_sizes, ["host"], "left")
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64(row_key, "html"), "n_parts"))
    )


def _parse_html(df: DataFrame) -> DataFrame:
    """Replace the last column, ``html``, with its parsed ``blocks``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "html"):
            yield *chunk.columns[:-1], list(
                map(page_blocks, decode_segments(chunk["html"]))
            )

    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(_BLOCKS_SCHEMA).fields]
    )
    return map_batches(df, parse_batches, schema)


def _to_page_stream(pages: pa.Table) -> PageStream:
    return PageStream.of(pages["host"].to_numpy(), pages["blocks"].combine_chunks())


def _count_pages_per_host(hosts: pa.ChunkedArray, pages: pa.Table) -> np.ndarray:
    """Count the rows of ``pages`` that belong to each entry of ``hosts``."""
    sorted_hosts = np.sort(pages["host"].to_numpy())
    query_hosts = hosts.to_numpy()
    return np.searchsorted(sorted_hosts, query_hosts, "right") - np.searchsorted(
        sorted_hosts, query_hosts, "left"
    )


def _find_template_candidates(
    pages: pa.Table, width: int, threshold: RepeatThreshold
) -> Columns:
    # Subtract an epsilon so rounding cannot drop a repeat exactly at the threshold in every part.
    min_pages = threshold.share * _count_pages_per_host(pages["host"], pages) - 1e-6
    is_whole_host = pages["n_parts"].to_numpy() == 1
    hashes, page_indices = _to_page_stream(pages).repeats(
        width, np.maximum(min_pages, threshold.pages * is_whole_host)
    )
    return hashes, pages["host"].take(page_indices), pages["n_parts"].take(page_indices)


def _count_candidate_pages(
    pages: pa.Table, candidates: pa.Table, width: int
) -> Columns:
    _, page_indices, candidate_indices = _to_page_stream(pages).occurrences(
        width, candidates["repeat"].combine_chunks()
    )
    deduped_indices = np.unique(candidate_indices << 32 | page_indices) >> 32
    page_counts = np.bincount(deduped_indices, minlength=len(candidates))
    key_cols = candidates.select(["repeat", "host", "n_parts"]).columns
    return *key_cols, page_counts, _count_pages_per_host(candidates["host"], pages)


def _strip_boilerplate(pages: pa.Table, repeats: pa.Table, width: int) -> Columns:
    block_lists = pages["blocks"].combine_chunks()
    blocks = block_lists.flatten()
    zones = RaggedArray.of_lengths(
        blocks.field("zone").to_numpy(), pc.list_value_length(block_lists)
    )
    is_link = blocks.field("is_link").to_numpy(zero_copy_only=False)

    is_template = _template_block_mask(
        _to_page_stream(pages), repeats, width, zones, is_link
    )
    is_content = _content_zone_mask(zones, is_link, ~is_template)
    n_content, n_repeated = (
        _count_per_page(zones, mask) for mask in (is_content, is_template)
    )
    texts = blocks.field("text").filter(is_content)
    texts_by_page = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_content)), texts)
    text = pc.binary_join(texts_by_page, pa.scalar("\n\n", texts.type))
    return text, zones.lengths, n_repeated, zones.lengths - n_repeated - n_content


def _template_block_mask(
    stream: PageStream,
    repeats: pa.Table,
    width: int,
    zones: RaggedArray,
    is_link: np.ndarray,
) -> np.ndarray:
    """Return a mask of the blocks to drop because they are covered by ``repeats``."""
    starts, page_indices, repeat_indices = stream.occurrences(
        width, repeats["repeat"].combine_chunks()
    )
    page_counts = repeats["n_holders"].to_numpy()[repeat_indices]
    meets_article_threshold = repeats["everywhere"].to_numpy()[repeat_indices]

    def find_covered_blocks(occurrence_mask: np.ndarray) -> np.ndarray:
        fully_covered = (
            stream.cover(width, starts[occurrence_mask & meets_article_threshold]) == 1
        )
        mostly_covered = stream.cover(width, starts[occurrence_mask]) > 0.5
        return np.where(zones.values >= Zone.MAIN, fully_covered, mostly_covered)

    is_template = find_covered_blocks(np.ones(len(starts), bool))
    is_content = _content_zone_mask(zones, is_link, np.ones(len(is_template), bool))
    is_duplicate = (_count_per_page(zones, is_content) > 0) & (
        _count_per_page(zones, is_content & ~is_template) == 0
    )
    if not is_duplicate.any():
        return is_template
    # A block's page count is that of the most frequent repeat whose midpoint falls inside it.
    block_page_counts = np.zeros(len(is_template), np.int64)
    midpoint_blocks = (
        np.searchsorted(stream.blocks.offsets, starts + width // 2, "right") - 1
    )
    np.maximum.at(block_page_counts, midpoint_blocks, page_counts)
    n_copies = np.where(is_duplicate, np.iinfo(np.int64).max, 0)
    is_shared_content = is_content & (block_page_counts > 0)
    np.minimum.at(
        n_copies,
        zones.owners()[is_shared_content],
        block_page_counts[is_shared_content],
    )
    return find_covered_blocks(page_counts > n_copies[page_indices])


def _content_zone_mask(
    zones: RaggedArray, is_link: np.ndarray, is_eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the eligible blocks in the innermost content zone of their page."""
    page_indices = zones.owners()
    best_zone = np.full(len(zones), Zone.UNMARKED, zones.values.dtype)
    np.maximum.at(
        best_zone,
        page_indices[is_eligible & ~is_link],
        zones.values[is_eligible & ~is_link],
    )
    return (
        is_eligible
        & (zones.values == best_zone[page_indices])
        & ((zones.values >= Zone.MAIN) | ~is_link)
    )


def _count_per_page(zones: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return zones.with_values(mask.astype(np.int64)).sums()
