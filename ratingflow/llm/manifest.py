"""A Merkle manifest of a table, from which every row can be proved to be unchanged.

The digests of a source's rows are the leaves of a tree in which three nodes
in a row have one parent; the roots of all sources are the leaves of another
such tree, whose root stands for the whole table.

Only every fifth level is stored.  A stored row holds one aligned subtree's
lowest nodes, at most 243.  A proof needs the levels between too: they are
computed again from the stored nodes below, give their siblings to each leaf's
proof, and are dropped.  So the manifest takes little more room than the
leaves, and no task ever holds more than one subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.places import numbered
from ratingflow.llm.tables import bound
from ratingflow.plans.workspace import materialize, run_dir
from ratingflow.sources.tables import load

#: Nodes with one parent, and levels from one stored level to the next.
FAN, LEVELS = 3, 5
SUBTREE = FAN**LEVELS

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Stored levels from the leaves up: ``sources`` has a tree per source, ``table`` one over the sources' roots."""

    sources: list[DataFrame]
    table: list[DataFrame]


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column, first: Column, n: Column | int) -> Column:
    return F.array_join(F.slice(nodes, first + 1, n), "")


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")),
                       lambda i: F.sha2(_joined(nodes, i * FAN, F.lit(FAN)), 256))


def _levels_above() -> Column:
    """0, 1, ... for each level of a subtree above its lowest; ``n`` nodes of a small tree need fewer than ``LEVELS``."""
    return F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda j: F.pow(F.lit(FAN), j) < F.col("n"))


def _grown() -> Column:
    """All levels of a stored subtree, from its lowest nodes to its top."""
    return F.aggregate(_levels_above(), F.array(F.transform("members", lambda m: m["item"]["digest"])),
                       lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, member: Column) -> Column:
    def at(j: Column) -> Column:
        place = F.floor(F.pmod(member, F.lit(SUBTREE)) / F.pow(F.lit(FAN), j)).cast("int")
        number = place % FAN
        nodes = F.element_at(levels, j + 1)
        return F.struct(_joined(nodes, place - number, number).alias("left"), _joined(nodes, place + 1, FAN - 1 - number).alias("right"))

    return F.transform(_levels_above(), at)


def _tops(level: DataFrame) -> DataFrame:
    """The top node of every stored subtree."""
    return level.select("tree", "subtree", "n", F.element_at(F.element_at(_grown(), -1), 1).alias("digest"))


def _build(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of the trees over ``leaves`` (``tree``, ``place``, ``n``, ``item``), and each ``tree``'s root ``digest``."""
    levels, nodes = [], leaves
    while True:
        level = materialize(
            nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("subtree"))
            .agg(F.max("n").alias("n"), F.collect_list(F.struct("place", "item")).alias("members"))
            .withColumn("members", F.array_sort("members", lambda a, b: (a["place"] - b["place"]).cast("int"))), f"{folder}/{len(levels)}")
        levels.append(level)
        tops = _tops(level)
        if level.where(F.col("n") > SUBTREE).isEmpty():
            return levels, tops
        nodes = tops.select("tree", F.col("subtree").alias("place"), F.ceil(F.col("n") / SUBTREE).alias("n"), F.struct("digest").alias("item"))


def build_manifest(leaves: DataFrame, folder: str | None = None) -> Manifest:
    """The manifest of ``leaves`` (``source``, ``key`` and ``digest``; other columns go along), stored in a new ``folder``.

    Leaves stand in the order of ``key``, null first, and of their digests
    where keys repeat.  Sources stand in the order of their bytes, null first.
    """
    folder = folder or run_dir(leaves.sparkSession, "manifest")
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "key", "digest",
                         F.struct("digest", F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")).alias("item"))
    sources, roots = _build(numbered(rows, "tree", "key", "digest"), f"{folder}/sources")
    over = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.struct("digest", F.struct("tree").alias("row")).alias("item"))
    return Manifest(sources, _build(numbered(over, "tree", "key"), f"{folder}/table")[0])


def _open(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's ``item`` and ``siblings`` up to its root and beyond; ``tops`` has these per ``tree``, and ``above``."""
    nodes = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels):
        proofs = bound(_grown(), lambda grown: F.transform("members", lambda m: F.struct(
            m["place"].alias("place"), m["item"].alias("item"), F.concat(_siblings(grown, m["place"]), F.col("siblings")).alias("siblings"))))
        nodes = (level.join(nodes.select("tree", F.col("place").alias("subtree"), "siblings", "above"), ["tree", "subtree"])
                 .select("tree", "above", F.inline(proofs)))
    return nodes


def prove(manifest: Manifest) -> DataFrame:
    """The columns of each leaf with ``subroot`` (its source's root), ``root`` and ``siblings``, its proof.

    ``siblings`` has an entry per level: the digests to the ``left`` and to the
    ``right`` of the leaf's own branch, as joined text.
    """
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    whole = _tops(manifest.table[-1]).select("tree", nothing.alias("siblings"), F.col("digest").alias("above"))
    subroots = _open(manifest.table, whole).select(
        F.col("item.row.tree").alias("tree"), "siblings", F.struct(F.col("item.digest").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return _open(manifest.sources, subroots).select("item.row.*", "above.*", "siblings")


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf's level upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a row with this ``digest`` leads to by its proof; another one than the manifest's if the row has changed."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf, source root, table root and proof of every document."""
    docs = load(spark, data_dir, "documents")
    leaves = docs.select("source", F.col("doc_id").alias("key"), row_digest(*[F.col(c) for c in DOCUMENT_FIELDS]).alias("digest"))
    return prove(build_manifest(leaves)).withColumnsRenamed({"key": "doc_id", "digest": "leaf"})
