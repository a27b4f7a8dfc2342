"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one 64-bit mask whose bit *i* says that rule *i* failed.  A policy is a
named mask of rules that reject a document, so changing or comparing policies
never reads the texts again: a verdict is one bitwise AND, and the effect of
dropping a rule from a policy comes from counts per mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.tables import bound
from ratingflow.sources.tables import load

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Rule name and the condition under which a document fails it; a rule's place is its bit.
RULES = (
    ("too_few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the acceptance rules: the names of the rules that reject."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in set(self.rules))


BASE = Policy("base", ("too_few_words", "repeated_phrases"))
STRICT = Policy("strict", tuple(name for name, _ in RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in ``words``."""
    hashes = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
                         lambda w, i: F.xxhash64(F.slice(words, i + 1, WINDOW)))

    def covered(h: Column) -> Column:
        # Sorting (hash, place) puts equal windows side by side; each repeated
        # window then covers the words up to the next repeated one, five at most.
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            last = F.struct(F.lit(None).cast("long").alias("h"), F.lit(None).cast("int").alias("i"))
            before = F.concat(F.array(last), p)
            after = F.concat(F.slice(p, F.lit(2), F.size(p)), F.array(last))
            near = F.zip_with(F.zip_with(p, F.slice(before, F.lit(1), F.size(p)),
                                         lambda a, b: F.struct(a["i"].alias("i"), a["h"].alias("h"),
                                                               F.coalesce(a["h"] == b["h"], F.lit(False)).alias("d"))),
                              after,
                              lambda a, b: F.when(a["d"] | F.coalesce(a["h"] == b["h"], F.lit(False)), a["i"]))
            return F.sort_array(F.filter(near, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("at"))
        return F.aggregate(bound(pairs, places), start,
                           lambda s, i: F.struct((s["n"] + F.least(i - s["at"], F.lit(WINDOW))).alias("n"), i.alias("at")),
                           lambda s: s["n"])

    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                 .otherwise(covered(h)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``_m``: the measurements that the rules read.

    A null text counts as an empty one.  Lines without a word are no lines.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = bound(lines, lambda a: F.struct(
        F.size(a).cast("long").alias("n_lines"),
        (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines")))
    word_counts = bound(F.array_remove(F.split(body, SPACE, -1), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    m = docs.withColumns({"_lines": line_counts, "_words": word_counts})
    return m.withColumn("_m", F.struct(
        "_words.n_words", "_words.word_chars", F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        "_lines.n_lines", "_lines.n_dup_lines", "_words.n_repeat_words")).drop("_lines", "_words")


def failure_bits(measures: str = "_m") -> Column:
    """The mask of failed rules, from a column of measurements."""
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        for name in names:
            condition = condition.replace(name, f"{measures}.{name}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long"))
    return bits


def build_ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, measurements and ``failed_bits``.

    Rows with equal or null keys stay separate rows.  An empty text fails
    ``too_few_words`` only.
    """
    return (measure(docs.select(key, text), text)
            .select(key, "_m.*", failure_bits().alias("failed_bits")))


def passes(policy: Policy, bits: str = "failed_bits") -> Column:
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, STRICT)) -> DataFrame:
    """What each rule of each policy does: documents it rejects, and those only it rejects.

    Counts per mask come first, so the rest works on at most one row per
    combination of rules that occurs.
    """
    counts = ledger.groupBy("failed_bits").agg(F.count(F.lit(1)).alias("n"))
    names = [name for name, _ in RULES]
    rows = F.array(*[F.struct(F.lit(p.version).alias("policy"), F.lit(rule).alias("rule"),
                              F.lit(p.mask).cast("long").alias("mask"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                     for p in policies for rule in p.rules])
    hit = F.col("failed_bits").bitwiseAND(F.col("r.mask"))
    return (counts.withColumn("r", F.explode(rows))
            .groupBy("r.policy", "r.rule")
            .agg(F.sum("n").alias("documents"),
                 F.coalesce(F.sum(F.when(hit != 0, F.col("n"))), F.lit(0)).alias("rejected_by_policy"),
                 F.coalesce(F.sum(F.when(hit.bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected_by_rule"),
                 F.coalesce(F.sum(F.when(hit == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_only_by_rule")))


def keep_accepted(docs: DataFrame, policy: Policy = STRICT, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` accepts, with their own columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return measure(rows).withColumn("bits", failure_bits()).where(passes(policy, "bits")).select("row.*")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdicts for every document."""
    ledger = build_ledger(load(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STRICT).alias("kept"), "n_lines", "failed_bits")
