"""Pack documents into sequences of a fixed token capacity by hierarchical best fit.

Each task packs its own pieces best fit, longest first, and emits the bins
that are nearly full as finished sequences.  The others rise through a tree:
in every round, the open bins of neighboring groups meet as single items and
are packed best fit again.  Best fit leaves at most one bin per group that is
no more than half full, and two fuller bins never fit together.  So a group
hands up its emptiest bins only, as many as the half-full bins of all later
rounds of its branch could use, and no task ever sees more than a few thousand
of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored
from ratingflow.llm.tokens import END_ID, default_tokenizer, encoder, text_groups
from ratingflow.sources.tables import load

CAPACITY = 2048
#: A bin with fewer free places than this is finished.
NEARLY_FULL = 4
#: Groups that meet in one round.
FAN_IN = 32
#: Rounds that open bins are kept for: enough for FAN_IN ** LEVELS tasks.
LEVELS = 4
#: Pieces that a task packs at once.
RUN_ROWS = 200_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each item, its offset there, fill of each bin), longest item first into the fullest bin with room."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += size
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, np.asarray(fills, np.int64)


def open_bins(fills: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins later rounds can still use: those at most half full, and the emptiest of the others."""
    underfull = fills <= capacity - NEARLY_FULL
    rank = np.empty(len(fills), np.int64)
    rank[np.argsort(fills, kind="stable")] = np.arange(len(fills))
    return underfull & ((2 * fills <= capacity) | (rank <= FAN_IN * LEVELS))


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False,
                  key: str = "doc_id") -> DataFrame:
    """The pieces to pack: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document of at most ``capacity`` ids, its end id included, is one piece.
    A longer one is cut into full pieces, with the remainder in front.  A null
    text is an empty one and has its end id only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            keys, types[0] = batch.column(0).to_pylist(), batch.column(0).type
            for first, texts in text_groups(batch.column(1)):
                rows: list[tuple] = []
                for k, raw in zip(keys[first:], enc.encode(texts)):
                    raw += end
                    n = len(raw) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = raw[4 * a:4 * b]
                        rows.append((k, i, a, b - a, zlib.crc32(part), part if keep_ids else None))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["key", "piece", "start", "length", "ids_crc32", "ids"]
    types = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    kind = docs.select(key).schema[0].dataType.simpleString()
    out = docs.select(key, "text").mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return (out if keep_ids else out.drop("ids")).withColumnRenamed("key", key)


def _pack_locally(pieces: DataFrame, capacity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, made, held, rows = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> pa.Table:
            table = pa.Table.from_batches(held)
            bins, offsets, fills = best_fit(table["length"].to_numpy(), capacity)
            out = table.append_column("bin", pa.array((task << 36) + made + bins))
            out = out.append_column("offset", pa.array(offsets))
            return out.append_column("open", pa.array(open_bins(fills, capacity)[bins])), len(fills)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= RUN_ROWS:
                table, n = packed()
                yield from table.to_batches()
                made, held, rows = made + n, [], 0
        if rows:
            yield from packed()[0].to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(run, f"{fields}, bin long, offset long, open boolean")


def _merge_round(bins: DataFrame, capacity: int) -> DataFrame:
    """Best fit of the open bins of each group; the fullest old bin gives its number to the new one."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin", ignore_index=True)
        into, shift, fills = best_fit(group["length"].to_numpy(), capacity)
        first = group["bin"][shift == 0].to_numpy()[np.argsort(into[shift == 0])]
        return pd.DataFrame({"bin": group["bin"], "into": first[into], "shift": shift, "length": fills[into],
                             "open": open_bins(fills, capacity)[into], "group": group["group"] // FAN_IN})

    return bins.groupBy("group").applyInPandas(
        run, "bin long, into long, shift long, length long, open boolean, group long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity``.

    ``pieces`` needs ``length``, between 1 and ``capacity``; its other columns
    pass through.  Sequences have no gaps.
    """
    local = stored(_pack_locally(pieces, capacity), "pack-local")
    bins = (local.where("open").groupBy("bin").agg(F.sum("length").alias("length"))
            .withColumn("group", F.floor(F.shiftright("bin", 36) / FAN_IN)))
    tasks = local.agg(F.max(F.shiftright("bin", 36))).first()[0] or 0
    moves, groups = None, tasks + 1
    while groups > 1:
        merged = stored(_merge_round(bins, capacity), "pack-round")
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"))
            moves = moves.join(later, "into", "left").select(
                "bin", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        bins = merged.where("open AND shift = 0").select(F.col("into").alias("bin"), "length", "group")
        groups = -(-groups // FAN_IN)
    if moves is None:
        placed = local.withColumn("sequence_id", F.col("bin"))
    else:
        placed = (local.join(moves, "bin", "left").withColumn("sequence_id", F.coalesce("into", "bin"))
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0))))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ``ids`` (little-endian 32 bits), from packed pieces that carry theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 ids."""
    return pack(cut_documents(load(spark, data_dir, "documents"), tokenizer or default_tokenizer()))
