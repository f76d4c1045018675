"""Partition a corpus into contiguous shards, minimising the largest shard size without splitting any group."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    md5,
    unhex,
)

from storepulse.llm.frames import prefix_sums
from storepulse.llm.texts import text_bytes
from storepulse.storage.scratch import save

# Start with 2 ** FIRST_BITS cells. Each refinement splits up to CELLS_PER_LOOK cells into 2 ** CLOSER_BITS each.
FIRST_BITS = 12
CLOSER_BITS = 8
CELLS_PER_LOOK = 1024
NEIGHBOURS = 6


class Cell(NamedTuple):
    """The first and last cut points in a range of ``2 ** bits`` bytes, and whether others lie between them."""

    first: int
    last: int
    bits: int
    hides_more: bool


class CutPoints:
    """An index of the byte offsets where groups start. Offsets stay in Spark; only cells near candidate cuts are refined.

    Lookups in a cell with unfetched points are approximate. Conservative estimates are real cut points and optimistic
    (``bold``) estimates are best-case bounds, so a capacity's feasibility is known as soon as the two agree.
    """

    def __init__(self, group_starts: DataFrame, total: int):
        self._starts, self._total = group_starts, total
        self._guessed: list[int] = []
        self._cells = [
            *self._fetch(lit(max(total.bit_length() - FIRST_BITS, 0))),
            Cell(total, total, 0, False),
        ]

    def _fetch(self, bits: Column) -> list[Cell]:
        selected_offsets = self._starts.select("offset", bits.alias("bits")).dropna()
        cells = selected_offsets.groupBy("bits", expr("shiftright(offset, bits)")).agg(
            F.min("offset").alias("first"),
            F.max("offset").alias("last"),
            (count("*") > 2).alias("hides_more"),
        )
        return sorted(Cell(*row) for row in cells.select(*Cell._fields).collect())

    def _look_closer(self) -> None:
        """Refine the cells with approximate lookups, plus their neighbours, where later cuts are likely to fall."""
        neighbours = (
            index + step
            for index in self._guessed
            for step in range(-NEIGHBOURS, NEIGHBOURS + 1)
        )
        indexes = dict.fromkeys([*self._guessed, *neighbours])
        cells = (
            self._cells[index] for index in indexes if 0 <= index < len(self._cells)
        )
        to_refine = [cell for cell in cells if cell.hides_more][:CELLS_PER_LOOK]
        cell_ids_by_bits = defaultdict(list)
        for cell in to_refine:
            cell_ids_by_bits[cell.bits].append(str(cell.first >> cell.bits))
        cases = (
            f"WHEN shiftright(offset, {bits}) IN ({', '.join(cell_ids)}) THEN {max(bits - CLOSER_BITS, 0)}"
            for bits, cell_ids in cell_ids_by_bits.items()
        )
        self._cells = sorted(
            {*self._cells} - {*to_refine}
            | {*self._fetch(expr(f"CASE {' '.join(cases)} END"))}
        )

    def _nearest(self, offset: int, upward: bool = False, bold: bool = False) -> int:
        """Return the nearest cut point at or before ``offset``, or at or after it if ``upward`` is set."""
        offset = min(max(offset, 0), self._total)
        if upward:
            index = bisect_left(self._cells, offset, key=lambda cell: cell.last)
        else:
            index = bisect_right(self._cells, offset, key=lambda cell: cell.first) - 1
        cell = self._cells[index]
        if not cell.first < offset < cell.last:
            return min(max(offset, cell.first), cell.last)
        if cell.hides_more:
            self._guessed.append(index)
            if bold:
                return offset
        return cell.last if upward else cell.first

    def _greedy_reach(self, shards: int, capacity: int, bold: bool) -> int:
        end_offset = 0
        for _ in range(shards):
            end_offset = self._nearest(end_offset + capacity, bold=bold)
        return end_offset

    def _fits(self, shards: int, capacity: int) -> bool:
        """Return whether greedily filling each shard up to ``capacity`` covers the whole corpus."""
        while True:
            self._guessed = []
            conservative, optimistic = (
                self._greedy_reach(shards, capacity, bold) == self._total
                for bold in (False, True)
            )
            if conservative == optimistic:
                return conservative
            self._look_closer()

    def least_capacity(self, shards: int) -> int:
        """Find the minimum feasible size of the largest shard by binary search."""
        return bisect_left(
            range(self._total), True, key=lambda capacity: self._fits(shards, capacity)
        )

    def _try_cuts(self, shards: int, capacity: int) -> list[int]:
        earliest_starts = [self._total]
        for _ in range(shards - 1):
            earliest_starts.append(
                self._nearest(earliest_starts[-1] - capacity, upward=True, bold=True)
            )
        cuts = [0]
        for remaining in range(shards - 1, 0, -1):
            lower_bound = max(
                earliest_starts[remaining], self._nearest(cuts[-1] + 1, upward=True)
            )
            even_split = cuts[-1] + (self._total - cuts[-1]) // (remaining + 1)
            target = min(
                max(even_split, lower_bound),
                self._nearest(cuts[-1] + capacity, bold=True),
            )
            candidates = (
                self._nearest(target, upward, bold=True) for upward in (False, True)
            )
            cuts.append(min(candidates, key=lambda cut: abs(cut - target)))
        return cuts

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """Return each shard's start offset. Spare ``capacity`` is spread across shards rather than left in the last."""
        while True:
            self._guessed = []
            cuts = self._try_cuts(shards, capacity)
            if not self._guessed:
                return cuts
            self._look_closer()


def assign_shards(
    docs: DataFrame, shards: int, group: Column | None = None, row_overhead: int = 8
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (consecutive from 0 per shard).

    A row's size is its UTF-8 byte length plus ``row_overhead``. Rows are ordered by ``group`` and then id, and a group
    is never split across shards. The default group is a digest of the text, which co-locates duplicates and shuffles
    the rest. The cuts minimise the largest shard for this ordering. Trailing shards are empty if groups are too few.

    Null text is treated as empty, null group keys form one group, and null ids sort first. Duplicate rows each get a
    slot. Row numbering is distributed across tasks, so groups can be arbitrarily large.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError(
            "the number of shards and the overhead of a row must be positive"
        )
    text = text_bytes()
    doc_sizes = docs.select(
        "doc_id",
        (length(text).cast("long") + row_overhead).alias("size"),
        crc32(text).alias("text_crc32"),
        (unhex(md5(text)) if group is None else group).alias("group"),
    )
    sort_cols = ["group", "doc_id", "text_crc32"]
    with_offsets = prefix_sums(
        save(doc_sizes, "sizes").rows,
        sort_cols,
        {"offset": col("size"), "number": lit(1)},
    )
    with_offsets = save(with_offsets, "placed").rows
    group_starts = with_offsets.groupBy("group").agg(
        F.min("offset").alias("offset"), F.min("number").alias("number")
    )
    group_starts = save(group_starts.drop("group"), "starts").rows

    cut_points = CutPoints(
        group_starts, with_offsets.agg(F.sum("size")).first()[0] or 0
    )
    cuts = cut_points.cuts(shards, cut_points.least_capacity(shards))
    row_number_by_offset = dict(
        group_starts.filter(f"offset IN ({', '.join(map(str, cuts))})").collect()
    )
    shard_start_rows = lit(np.array([row_number_by_offset.get(cut, 0) for cut in cuts]))

    @arrow_udf("int")
    def find_shard(offsets: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(cuts, offsets.to_numpy(), side="right") - 1, pa.int32()
        )

    slot = col("number") - shard_start_rows[col("shard")]
    sharded = with_offsets.withColumn("shard", find_shard("offset"))
    return sharded.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
