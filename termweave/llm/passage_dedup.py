"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide suffix array is too large to build or store, and most text is unique. Instead:

1. Split texts into anchor spans (see ``stretches``) and count only their anchors. A span with a
   unique anchor cannot contain a repeated window.
2. Partition the remaining spans by anchor. Spans of skewed anchors are deduplicated and split
   first.
3. In each task, build a suffix array over the spans of a few anchors at a time and use it to find
   the repeated windows.

Hashes only determine partitioning; duplicates are detected by comparing content. Byte windows and
word windows are processed together and distinguished by ``kind``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from termweave.functions.arrays import let
from termweave.llm.ragged import RaggedArray, ragged_arange, run_start_mask
from termweave.llm.row_keys import ROW_KEY, with_row_keys
from termweave.llm.stretches import AnchorSpans
from termweave.llm.suffix_sort import SuffixArray
from termweave.llm.tasks import Columns, chunks, map_batches
from termweave.llm.windows import Bytes, Window, Words
from termweave.scaling import Sized, WideRows, checkpoint, lookup, scratch_table, sized

# Schema of a byte range covered by consecutive windows of the same kind.
_RANGES = "id_hash long, text_hash long, kind int, start int, end int"
_RANGE_COLUMNS = (*ROW_KEY, "kind", "start", "end")
_BYTES = "binary(coalesce(row.text, ''))"
# Suffix arrays over roughly this many bytes fit in the CPU cache.
_SHARD_BYTES = 2**17
# Spans per salt bucket of a skewed anchor. Each pass reduces identical spans by this factor.
_STRETCHES_PER_PART = 1024


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_bytes: int = 2**21,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    Texts are compared as UTF-8 bytes. A byte is repeated if it is in a substring of ``min_bytes``
    that also occurs at another position in any document, including overlapping matches in the same
    one. All occurrences are marked, including the first. ``spans`` contains the ``start`` and
    exclusive ``end`` of each maximal run of repeated bytes. Spans sharing an anchor are split
    further if they exceed ``anchor_bytes``, which bounds task memory without affecting results.

    If ``min_words`` is set, an additional ``passages`` column contains the byte ranges of repeated
    passages of that many words, in the same format. Words are split on ASCII whitespace, ignoring
    its type and length. Passages do not affect ``kept``.

    Null text is treated as empty, and ids may be null. Duplicate rows each produce a result and
    count as repeats of each other. Very long texts are processed whole, in linear time. Other
    columns are ignored, and empty input produces empty output.
    """

    def filter_spans_sql(kind: int) -> str:
        return f"transform(filter(spans, s -> s.kind = {kind}), s -> struct(s.start, s.end))"

    rows = _to_wide_rows(docs.select("doc_id", "text"))
    ranges = _find_repeated_ranges(rows, min_bytes, min_words, anchor_bytes)
    return (
        _with_spans(rows, ranges)
        .selectExpr(
            "row",
            f"{filter_spans_sql(0)} AS spans",
            f"{filter_spans_sql(1)} AS passages",
        )
        .selectExpr(
            "row.doc_id",
            "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes",
            "spans",
            f"binary({let('bytes', _BYTES, _remove_spans_sql('spans'))}) AS kept",
            *["passages"] * bool(min_words),
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_bytes: int = 2**21,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, keeping all columns.

    If ``min_words`` is set, word-level passages are removed too. Spans are expanded to character
    boundaries, so texts remain valid UTF-8. Rows left with only whitespace are dropped, which
    includes sufficiently long duplicate rows. Rows without repeats, including null and empty texts,
    are unchanged. Long texts, ids and empty input are handled as in ``find_repeated_passages``.
    Input column names cannot collide with internal ones.
    """

    def align_sql(position: str, sign: str) -> str:
        cases = (
            f"WHEN substring(bytes, {position} {sign} {n} + 1, 1) NOT BETWEEN X'80' AND X'BF' "
            f"THEN {position} {sign} {n}"
            for n in range(3)
        )
        return f"CASE {' '.join(cases)} ELSE {position} {sign} 3 END"

    aligned = f"struct({align_sql('s.start', '-')} AS start, {align_sql('s.end', '+')} AS end)"
    removal = let(
        "characters",
        f"transform(spans, s -> {aligned})",
        _remove_spans_sql("characters"),
    )
    remaining_text = expr(
        f"if(size(spans) = 0, row.text, {let('bytes', _BYTES, removal)})"
    )
    rows = _to_wide_rows(docs)
    ranges = _find_repeated_ranges(rows, min_bytes, min_words, anchor_bytes)
    return (
        _with_spans(rows, ranges.withColumn("kind", lit(0)))
        .select("row", "spans", explode(array(remaining_text)).alias("rest"))
        .where(r"size(spans) = 0 OR rest RLIKE r'\S'")
        .select(col("row").withField("text", col("rest")).alias("row"))
        .select("row.*")
    )


def _to_wide_rows(docs: DataFrame) -> WideRows:
    """Key each ``row`` for the joins with its candidate spans and, later, its repeated spans."""
    return WideRows(with_row_keys(docs).select(*ROW_KEY, "row"), ROW_KEY)


def _find_repeated_ranges(
    rows: WideRows, min_bytes: int, min_words: int | None, anchor_bytes: int
) -> DataFrame:
    windows = [Window(min_bytes, Bytes)]
    if min_words is not None:
        windows.append(Window(min_words, Words))
    passages, skewed_anchors = _find_candidate_passages(rows, windows, anchor_bytes)
    return _find_repeated_windows(passages, skewed_anchors, windows, anchor_bytes)


def _with_spans(rows: WideRows, ranges: DataFrame) -> DataFrame:
    """Left join each ``row`` with the merged ranges of its text as ``spans``."""
    joined = rows.lookup(_merge_ranges(ranges), "left")
    return joined.selectExpr("row", "coalesce(spans, array()) AS spans")


def _remove_spans_sql(spans: str) -> str:
    """Build SQL that concatenates the parts of ``bytes`` outside ``spans`` into a string."""
    gaps = (
        f"zip_with(array_prepend({spans}.end, 0), array_append({spans}.start, length(bytes)), "
        "(first, end) -> string(substring(bytes, first + 1, end - first)))"
    )
    return f"concat_ws('', {gaps})"


def _find_candidate_passages(
    rows: WideRows, windows: Sequence[Window], anchor_bytes: int
) -> tuple[DataFrame, Sized]:
    """Return the text covered by spans with a non-unique anchor, and the skewed anchors.

    Anchor spans overlap threefold, so the merged text is stored and spans are extracted on demand.
    """
    texts = rows.frame.selectExpr(*ROW_KEY, "0 AS start", "row.text AS bytes")
    schema = f"{_RANGES}, anchor long, may_repeat boolean"
    with scratch_table(
        map_batches(texts, partial(_split_passages, windows, 0), schema)
    ) as anchors:
        shared = sized(
            _find_shared_anchors(anchors, "sum(1 + int(may_repeat)) > 1", anchor_bytes)
        )
        candidates = _merge_ranges(lookup(anchors, shared, ["anchor"], "left_semi"))
    passage = "struct(s.kind, s.start, substring(whole, s.start + 1, s.end - s.start) AS bytes)"
    passages = let("whole", "binary(row.text)", f"transform(spans, s -> {passage})")
    extracted = rows.lookup(candidates).selectExpr(*ROW_KEY, f"inline({passages})")
    return checkpoint(extracted), sized(shared.frame.where("n_parts > 0"))


def _find_shared_anchors(
    spans: DataFrame, condition: str, anchor_bytes: int
) -> DataFrame:
    """Return each ``anchor`` matching ``condition``, with ``n_parts`` salt buckets if skewed."""
    is_skewed = f"sum(end - start) > {anchor_bytes} AND count(1) > 1"
    n_parts = f"if({is_skewed}, ceil(count(1) / {_STRETCHES_PER_PART}), 0) AS n_parts"
    anchor_stats = spans.groupBy("anchor").agg(
        expr(f"{condition} AS is_shared"), expr(n_parts)
    )
    return anchor_stats.where("is_shared").drop("is_shared")


def _extract_anchor_spans(
    passages: DataFrame, windows: Sequence[Window], level: int
) -> DataFrame:
    schema = f"{_RANGES}, anchor long, bytes binary"
    return map_batches(passages, partial(_split_passages, windows, level), schema)


def _find_repeated_windows(
    passages: DataFrame, skewed: Sized, windows: Sequence[Window], anchor_bytes: int
) -> DataFrame:
    """Return the byte ranges of runs of repeated windows. Ranges may overlap."""
    spans = _extract_anchor_spans(passages, windows, 0)
    unskewed = []
    duplicate_ranges = []
    for level in range(1, len(windows[0].grams)):
        if level > 1:
            spans = checkpoint(spans)
            skewed = sized(
                _find_shared_anchors(spans, "true", anchor_bytes).where("n_parts > 0")
            )
        if not skewed.n_rows:
            break
        unskewed.append(lookup(spans, skewed, ["anchor"], "left_anti"))
        marked = _mark_duplicate_spans(lookup(spans, skewed, ["anchor"]))
        duplicate_ranges.append(marked.where("has_twin").select(*_RANGE_COLUMNS))
        spans = _extract_anchor_spans(marked.where("is_first"), windows, level)
    partitioned = reduce(DataFrame.unionByName, unskewed, spans).repartition("anchor")
    sorted_spans = partitioned.sortWithinPartitions("anchor")
    ranges = map_batches(
        sorted_spans, partial(_find_repeats_in_partition, windows), _RANGES
    )
    return reduce(DataFrame.unionByName, duplicate_ranges, ranges)


def _mark_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Flag identical spans within each of an anchor's ``n_parts`` salt buckets.

    Duplicates are repeated in full, so only the first needs to be compared with other spans.
    """
    spec = "(PARTITION BY anchor, part, kind, bytes ORDER BY id_hash, text_hash, start)"
    return checkpoint(
        spans.selectExpr(
            "*", "pmod(xxhash64(id_hash, text_hash, start), n_parts) AS part"
        )
        .selectExpr(
            "*",
            f"row_number() OVER {spec} = 1 is_first",
            f"lead(1) OVER {spec} AS next",
        )
        .selectExpr(
            *_RANGE_COLUMNS,
            "is_first",
            "NOT is_first OR next IS NOT NULL AS has_twin",
            "if(is_first, bytes, NULL) AS bytes",
        )
    )


def _merge_ranges(ranges: DataFrame) -> Sized:
    """Merge overlapping or adjacent ranges of the same kind into ``spans`` for each row key."""
    spec = f"PARTITION BY {', '.join(ROW_KEY)}, kind ORDER BY start"
    prev_max_end = (
        f"max(end) OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return sized(
        ranges.groupBy(*ROW_KEY, "kind", "start")
        .agg(expr("max(end) AS end"))
        .repartition(*ROW_KEY)
        .selectExpr("*", f"int(coalesce(start > {prev_max_end}, true)) AS opens")
        .selectExpr("*", f"sum(opens) OVER ({spec}) AS span")
        .groupBy(*ROW_KEY, "kind", "span")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .groupBy(*ROW_KEY)
        .agg(expr("sort_array(collect_list(struct(kind, start, end))) AS spans"))
    )


def _split_passages(
    windows: Sequence[Window], level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split passages, given as ``bytes`` and a document ``start`` offset, into anchor spans.

    Passages with a ``kind`` yield spans of that kind along with their bytes. Full texts yield
    spans of every kind along with ``may_repeat``.
    """
    # A span may contain just one window, in which case it is still a full window long.
    n_bytes = 2**12 * max(window.size - window.grams[level] + 1 for window in windows)
    for chunk in chunks(batches, "bytes", n_bytes):
        is_full_text = "kind" not in chunk.column_names
        for kind, window in enumerate(windows):
            rows = (
                chunk if is_full_text else chunk.filter(pc.equal(chunk["kind"], kind))
            )
            passages = RaggedArray.of_binary(rows["bytes"])
            units = window.units(passages)
            spans = AnchorSpans.of(units.hashes, window.size, window.grams[level])
            ranges = units.byte_ranges(
                spans.row, spans.start, spans.n_windows + window.size - 1
            )
            yield (
                *_to_document_ranges(rows, spans.row, kind, *ranges),
                spans.anchor,
                (
                    spans.may_repeat
                    if is_full_text
                    else passages.cut_out(spans.row, *ranges)
                ),
            )


def _find_repeats_in_partition(
    windows: Sequence[Window], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in _iter_shards(batches, len(windows) * _SHARD_BYTES):
        for kind in pc.unique(shard["kind"]).to_pylist():
            spans = shard.filter(pc.equal(shard["kind"], kind))
            window = windows[kind]
            encoded = spans["bytes"].combine_chunks().dictionary_encode()
            codes = encoded.indices.to_numpy()
            units = window.units(RaggedArray.of_binary(encoded.dictionary))
            starts, n_windows = _find_repeated_runs(
                units.symbols, np.bincount(codes), window.size
            )
            ranges = units.byte_ranges(
                starts.owners(), starts.values, n_windows + window.size - 1
            )
            runs_by_row = ragged_arange(starts.lengths[codes])
            rows = runs_by_row.owners()
            runs = starts.offsets[codes[rows]] + runs_by_row.values
            yield _to_document_ranges(
                spans, rows, kind, *(bounds[runs] for bounds in ranges)
            )


def _to_document_ranges(
    passages: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    kind: int,
    *bounds: np.ndarray,
) -> Columns:
    """Convert passage-relative start and end offsets to document-relative range columns."""
    base_offsets = passages["start"].to_numpy()[row_indices]
    keys = (passages[name].to_numpy()[row_indices] for name in ROW_KEY)
    return (
        *keys,
        np.full(len(row_indices), kind),
        *(base_offsets + bound for bound in bounds),
    )


def _find_repeated_runs(
    spans: RaggedArray, counts: np.ndarray, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets and lengths of runs of repeated windows in each distinct span."""
    span_ids = spans.owners()
    valid = np.arange(len(span_ids)) + width <= spans.offsets[1:][span_ids]
    repeated = (
        SuffixArray(spans.values, width).repeats(valid) | valid & (counts > 1)[span_ids]
    )
    boundaries = np.flatnonzero(run_start_mask(repeated) | run_start_mask(span_ids))
    lengths = np.diff(boundaries, append=len(span_ids))[repeated[boundaries]]
    starts = boundaries[repeated[boundaries]]
    relative_starts = starts - spans.offsets[span_ids[starts]]
    return RaggedArray(relative_starts, np.searchsorted(starts, spans.offsets)), lengths


def _iter_shards(batches: Iterator[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by anchor into small tables without splitting an anchor's rows."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks(batches, "bytes", n_bytes):
        last_anchor = chunk["anchor"][-1]
        last_anchor_start = pc.index(chunk["anchor"], last_anchor).as_py()
        if last_anchor_start or buffer and buffer[-1]["anchor"][-1] != last_anchor:
            yield pa.Table.from_batches([*buffer, chunk.slice(0, last_anchor_start)])
            buffer = []
        buffer.append(chunk.slice(last_anchor_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
