"""Join, row numbering and checkpoint utilities that handle data skew."""

from termweave.scaling.bloom import BloomFilter
from termweave.scaling.concurrency import side_by_side
from termweave.scaling.joins import WideRows, join_by_frequency, lookup, salted_join
from termweave.scaling.ordering import (
    number_rows,
    number_runs,
    running_sums,
    sort_rows,
    top_rows,
)
from termweave.scaling.scratch import checkpoint, scratch_folder, scratch_table
from termweave.scaling.sizing import Sized, sized

__all__ = [
    "BloomFilter",
    "Sized",
    "WideRows",
    "checkpoint",
    "join_by_frequency",
    "lookup",
    "number_rows",
    "number_runs",
    "running_sums",
    "salted_join",
    "scratch_folder",
    "scratch_table",
    "side_by_side",
    "sized",
    "sort_rows",
    "top_rows",
]
