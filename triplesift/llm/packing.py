"""Pack pieces into sequences by best-fit bin packing, in bulk-synchronous supersteps.

Each piece longer than half the capacity starts its own sequence. The rest are placed in supersteps:

1. Open new sequences, up to a lower bound computed from the size histograms.
2. Range-sort the waiting pieces and the gaps together by descending size.
3. Sweep the sorted rows, matching each piece to the smallest free gap that fits it. Pieces that
   compete for the same gap are assigned in rank order, and the others get the next smallest.
4. Shrink each gap by the size of the pieces placed in it.

A gap that could hold the largest waiting piece several times is split into that many gaps. This
keeps the number of supersteps roughly logarithmic in the capacity, regardless of the piece count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplesift.llm.frames import restore_columns, stash_columns
from triplesift.plans.lineage import (
    materialize,
    save_with_metrics,
    release_scratch_tables,
)
from triplesift.plans.ordering import add_row_numbers, add_running_total


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset``. Pieces are laid out contiguously from 0.

    No sequence exceeds ``capacity``. Every row is placed separately, including duplicates. Rows
    whose length is null, non-positive or greater than the capacity get nulls in both columns.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    size = F.col("size")
    is_large = size.between(capacity // 2 + 1, capacity)
    stashed = stash_columns(
        pieces, id=F.monotonically_increasing_id(), size=F.col(length).cast("long")
    )
    stashed, metrics = save_with_metrics(
        materialize, stashed, large=F.count_if(is_large)
    )

    sizes = stashed.select("id", "size")
    large_pieces = add_row_numbers(sizes.filter(is_large), "sequence").withColumn(
        "offset", F.lit(0).cast("long")
    )
    waiting = sizes.filter(size.between(1, capacity // 2))
    sequences = large_pieces.select("sequence", size.alias("used"))
    placements = large_pieces.drop("size")
    num_sequences = metrics["large"]
    supersteps = []
    while True:
        sequences = sequences.filter(F.col("used") < capacity)
        piece_counts, gap_counts = _compute_size_histograms(
            waiting, sequences, capacity
        )
        if not piece_counts.any():
            break
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences := num_sequences + num_new
        )
        sequences = sequences.union(new_sequences.select("id", F.lit(0)))
        gaps = _find_usable_gaps(
            sequences, capacity, *map(int, np.flatnonzero(piece_counts)[[0, -1]])
        )
        supersteps.append(
            state := materialize(_fill_gaps(sequences, _sweep(waiting, gaps)))
        )
        placements = placements.union(state.select(*placements.columns).dropna())
        waiting = state.filter(F.isnull("sequence")).select("id", "size")
        sequences = state.filter(F.isnull("id")).select("sequence", "used")

    placements = materialize(placements)
    release_scratch_tables(*supersteps)
    return restore_columns(
        stashed.join(placements, "id", "left"),
        pieces,
        sequence_id="sequence",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)`` training rows."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _compute_size_histograms(
    waiting: DataFrame, sequences: DataFrame, capacity: int
) -> np.ndarray:
    """Count the waiting pieces and the gaps of each size up to the capacity."""
    gaps = sequences.select(F.lit(1), capacity - F.col("used"))
    combined = waiting.select(F.lit(0).alias("side"), "size").union(gaps)
    counts = np.zeros((2, capacity + 1), np.int64)
    for side, size, count in combined.groupBy("side", "size").count().collect():
        counts[side, size] = count
    return counts


def _min_additional_sequences(piece_counts: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given piece and gap size histograms.

    For each size, the pieces at least that large need both enough total space in large enough gaps
    and enough slots of that size. Sequences are opened first for pieces that fit two or three per
    sequence; otherwise smaller pieces would spread across empty sequences instead of filling the
    gaps that the larger ones leave.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    if (pieces_per_sequence := capacity // np.flatnonzero(piece_counts)[-1]) <= 3:
        piece_counts = piece_counts * (sizes > capacity // (pieces_per_sequence + 1))
    excess, pieces_at_least, gaps_at_least = (
        np.cumsum(values[::-1])[::-1]
        for values in ((piece_counts - gaps) * sizes, piece_counts, gaps)
    )
    slot_bounds = (
        -(
            (gaps_at_least[size::size].sum() - pieces_at_least[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess.max() // capacity), *slot_bounds))


def _find_usable_gaps(
    sequences: DataFrame, capacity: int, min_piece_size: int, max_piece_size: int
) -> DataFrame:
    """Return ``(sequence, size)`` for each gap that fits the smallest piece.

    Large gaps are split into as many equal parts as can each hold the largest piece.
    """
    free_space = capacity - F.col("used")
    num_parts = F.greatest(F.floor(free_space / max_piece_size), F.lit(1)).cast("int")
    part_size = F.explode(F.array_repeat(F.floor(free_space / num_parts), num_parts))
    return sequences.filter(free_space >= min_piece_size).select(
        "sequence", part_size.alias("size")
    )


def _sweep(waiting: DataFrame, gaps: DataFrame) -> DataFrame:
    """Match waiting pieces to gaps as ``(id, size, sequence)``, with a null sequence if unmatched.

    This simulates a stack: in descending size order, each gap is pushed and each piece pops the top
    gap. The stack depth is a running total, and a piece's gap is the previous row at the same depth.
    Each size crosses a depth at most twice, so no window partition exceeds ``2 * capacity`` rows.
    """
    pushes = gaps.select(F.col("sequence").alias("id"), "size", F.lit(1).alias("step"))
    events = pushes.union(waiting.select("id", "size", F.lit(-1)))
    sort_order = [F.desc("size"), F.desc("step")]
    events, _ = add_running_total(events, "step", [*sort_order, "id"], "depth")
    depth_window = Window.partitionBy(
        F.col("depth") + F.greatest("step", F.lit(0))
    ).orderBy(*sort_order)
    matched = events.withColumn("sequence", F.lag("id").over(depth_window))
    return matched.filter(F.col("step") < 0).select("id", "size", "sequence")


def _fill_gaps(sequences: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the pieces with their ``offset``, plus a null-ID row per sequence with its ``used`` size."""
    rows = matched.union(sequences.select(F.lit(None), "used", "sequence"))
    partition_key = F.coalesce("sequence", -1 - F.col("id"))
    running_window = Window.partitionBy(partition_key).orderBy(F.asc_nulls_first("id"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "offset": F.sum("size").over(running_window) - F.col("size"),
            "used": F.sum("size").over(full_window),
        }
    )
