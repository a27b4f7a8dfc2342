"""Token ids of documents: encoding, and a compact file format for them.

Encoding maps each document to the ids of a tokenizer file plus an end id.

The file format ranks all ids by how often the corpus uses them and stores the
ranks in as few whole bytes as each needs, one to four.  The byte counts, two
bits per id, stand in a separate stream of control bytes, so a reader finds
every id by a table lookup per control byte and running sums, without a branch
per id.  A block holds the ids of consecutive documents.  Blocks are rows of
Parquet files, so Spark commits them whole, on any store, whatever executors
are lost; a vocabulary table beside them gives the id of each rank.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored
from ratingflow.plans.workspace import run_dir
from ratingflow.sources.tables import load

END_ID = 0
#: Distinct words that a worker remembers the ids of before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Longer parts of a line come up too rarely to be remembered.
LONGEST_REMEMBERED = 64
#: Ids per block, about; a longer document is a block of its own.
BLOCK_IDS = 1 << 17


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Words(dict):
    """Ids of space-separated parts of lines, after ``space``: part -> little-endian 32-bit ids.

    A part that starts with white space, or is empty, has no ids of its own
    (None): how it splits depends on its neighbors.  The words of an ``older``
    collection are taken over as they come up again.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer, space: str, older: dict[str, bytes]):
        super().__init__()
        self.space, self.space_letter = space, self.letters[32] if space else ""
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, older
        self.marks = {c: array("I", tokenizer.encode(c, add_special_tokens=False).ids).tobytes() for c in ".,;:!?"}

    def __missing__(self, part: str) -> bytes | None:
        if part in self.older:
            ids = self.older[part]
        elif part.isalpha() and (part.isascii() or len(part.encode()) <= 2 * len(part)):
            # Letters alone are one piece for the model, so the steps before it can be left out.
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(self.space_letter + written)]).tobytes()
        elif not part or part[0].isspace():
            ids = None
        elif part[-1] in self.marks and part[:-1].isalpha():
            ids = self[part[:-1]] + self.marks[part[-1]]
        else:
            ids = array("I", self.tokenizer.encode(self.space + part, add_special_tokens=False).ids).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids


class Encoder:
    """Ids of whole texts by a byte-level BPE tokenizer that splits before a space and a word.

    Such a tokenizer never joins a word with what stands before its space or
    line, so a text's ids are those of its parts in turn, and parts that came
    before need no second encoding.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first, self.later = Words(self.tokenizer, "", {}), Words(self.tokenizer, " ", {})
        self.line_end = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _renewed(self, words: Words) -> Words:
        if len(words) <= REMEMBERED_WORDS:
            return words
        words.older = {}
        return Words(self.tokenizer, words.space, words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text."""
        first, later = self.first, self.later = self._renewed(self.first), self._renewed(self.later)
        line_end, later_ids, out = self.line_end, later.__getitem__, []
        for text in texts:
            if any(mark in text for mark in self.special):
                out.append(self.whole(text))
                continue
            parts: list[bytes | None] = []
            for line in text.split("\n"):
                start, *rest = line.split(" ")
                parts += (line_end, first[start])
                parts += map(later_ids, rest)
            try:
                out.append(b"".join(parts[1:]))
            except TypeError:  # a part without ids of its own
                out.append(self.whole(text))
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)


def text_groups(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in groups of about ``most_bytes``; null is an empty text."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts):
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= most_bytes:
            yield first, group
            first, size, group = i + 1, 0, []
    if group:
        yield first, group


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``: each document's 16-bit (or, for large vocabularies, 32-bit) ids and the end id.

    Ids are little-endian; ``wide`` tells which width a row has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                ids, wide = [], []
                for raw in enc.encode(texts):
                    values = np.frombuffer(raw + end, "<u4")
                    wide.append(bool(values.max() > 0xFFFF))
                    ids.append(values.tobytes() if wide[-1] else values.astype("<u2").tobytes())
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(ids, pa.binary()), pa.array(wide)],
                                      names=["key", "ids", "wide"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, ids binary, wide boolean").withColumnRenamed("key", key)


def unpack(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2").astype("<u4")


# --- the file format -------------------------------------------------------

#: Byte counts (1 to 4) of the four ids that a control byte describes.
_COUNTS = (np.arange(256)[:, None] >> (np.arange(4) * 2) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << (np.arange(4, dtype=np.uint8) * 2)).sum(axis=1, dtype=np.uint8)
    keep = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[keep].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers behind ``pack_ranks``."""
    counts = _COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(counts, dtype=np.int64)
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    starts = ends - counts
    out = raw[starts].astype("<u4")
    for j in range(1, int(counts.max(initial=1))):
        more = np.flatnonzero(counts > j)
        out[more] |= raw[starts[more] + j].astype("<u4") << np.uint32(8 * j)
    return out


def rank_ids(encoded: DataFrame) -> DataFrame:
    """``rank`` and ``id`` of every id in use, the most frequent first; at most one row per vocabulary entry."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for wide in (False, True):
                column = batch.column(0).filter(pc.equal(batch.column(1), wide))
                seen = np.bincount(unpack(b"".join(column.to_pylist()), wide))
                if len(seen) > len(total):
                    total = np.concatenate([total, np.zeros(len(seen) - len(total), np.int64)])
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    counts = encoded.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def write_token_files(encoded: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents' ids in ascending ``key`` order under ``path``.

    ``blocks`` holds the files: part files follow each other in key order, as
    do the blocks within one.  ``vocabulary`` holds the id of each rank.
    Repeated keys stay separate documents side by side; null keys come first.
    """
    spark = encoded.sparkSession
    rank_ids(encoded).write.parquet(f"{path}/vocabulary")
    # One row per vocabulary entry: its size is that of the tokenizer.
    rows = spark.read.parquet(f"{path}/vocabulary").toPandas()
    table = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint32)
    table[rows["id"].to_numpy()] = rows["rank"].to_numpy()
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            control, data = pack_ranks(shared.value[np.concatenate(ids)])
            return pa.record_batch([
                pa.array([shard]), pa.array([block]), pa.array([keys], pa.list_(kind)),
                pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                names=["shard", "block", "keys", "lengths", "control", "data"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for k, raw, wide in zip(batch.column(0), batch.column(1), batch.column(2)):
                keys.append(k.as_py())
                ids.append(unpack(raw.as_py(), wide.as_py()))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield flush()
                    block, keys, ids, size = block + 1, [], [], 0
        if keys:
            yield flush()

    kind = encoded.schema[key].dataType.simpleString()
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (encoded.select(key, "ids", "wide").repartitionByRange(parts, key).sortWithinPartitions(key, "ids")
     .mapInArrow(run, f"shard long, block long, keys array<{kind}>, lengths array<bigint>, control binary, data binary")
     .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Each document's ids (little-endian 32 bits) from the files, and where they start in the whole corpus."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toPandas()
    shared = spark.sparkContext.broadcast(rows["id"].to_numpy().astype("<u4"))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, so the running sum over all of them is small.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("shard_start"))
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(shards, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("inside")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, lengths, control, data, start in zip(*batch.columns):
                sizes = lengths.values.to_numpy()
                ids = shared.value[unpack_ranks(control.as_py(), data.as_py(), int(sizes.sum()))]
                ends = np.cumsum(sizes)
                yield pa.record_batch([
                    keys.values, pa.array(start.as_py() + ends - sizes),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())],
                    names=["key", "start", "ids"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (blocks.join(starts, ["shard", "block"]).select("keys", "lengths", "control", "data", "start")
            .mapInArrow(run, f"key {kind}, start long, ids binary").withColumnRenamed("key", key))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe what each document has there."""
    encoded = stored(encode_documents(load(spark, data_dir, "documents"), tokenizer or default_tokenizer()), "token-ids")
    path = run_dir(spark, "token-files")
    write_token_files(encoded, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
