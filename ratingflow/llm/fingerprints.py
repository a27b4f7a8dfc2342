"""Document fingerprints that can be subtracted to find what changed.

A text is a set of paragraphs, its lines; a long line counts as several, cut
where the words themselves say so, so an edit moves no cut elsewhere.  Each paragraph
digest is added to three cells of an invertible Bloom lookup table.  Cell by
cell, the difference of two tables holds only the digests that one text has
and the other lacks.  Cells with a single digest give it away; taking it out
of its other cells frees the next, until all are recovered.  If that stalls,
the tables were too small for the difference and larger ones are built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.arrow_text import mix, text_pieces, word_places

#: Cells per third of the table that serves as the fingerprint.
CELLS = 8
#: A table that fails to peel is followed by one this many times larger.
GROWTH = 4
#: Lines with more words than this are cut further, after words whose hash starts with two zero bits: every 4 words, about.
LONG_LINE, CUT_BITS = 12, 2


def digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, digest) of the paragraphs of each row; repeats of a paragraph get digests of their own."""
    hashes, starts = word_places(data, offsets, lower=False)
    rows = np.searchsorted(offsets, starts, "right") - 1
    if not len(hashes):
        return rows, hashes
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    last = np.append((rows[1:] != rows[:-1]) | (line[1:] != line[:-1]), True)  # word of its line
    lengths = np.diff(np.flatnonzero(last), prepend=-1)
    ends = last | (((hashes >> np.uint64(64 - CUT_BITS)) == 0) & np.repeat(lengths > LONG_LINE, lengths))
    first = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    out = mix(np.add.reduceat(mix(hashes + mix(place.astype(np.uint64))), first))
    rows = rows[first]
    order = np.lexsort((out, rows))
    out, rows = out[order], rows[order]
    new = np.concatenate([[True], (out[1:] != out[:-1]) | (rows[1:] != rows[:-1])])
    number = np.arange(len(out)) - np.maximum.accumulate(np.where(new, np.arange(len(out)), 0))
    return rows, np.where(new, out, mix(out + number.astype(np.uint64)))


class Tables:
    """Lookup tables of several rows side by side; row *r* has ``3 * cells[r]`` cells."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.starts = np.cumsum(3 * cells) - 3 * cells
        n = int(3 * cells.sum())
        self.count, self.keys, self.checks = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)

    def places(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        size = self.cells[rows]
        return np.concatenate([
            self.starts[rows] + j * size + (mix(keys + np.uint64(j + 1)) % size.astype(np.uint64)).astype(np.int64) for j in range(3)])

    def add(self, rows: np.ndarray, keys: np.ndarray, sign: np.ndarray | int) -> None:
        at = self.places(rows, keys)
        signs = np.tile(np.broadcast_to(np.asarray(sign, np.int64), keys.shape), 3)
        factor = signs.astype(np.uint64)  # -1 wraps around, as sums modulo 2**64 need
        np.add.at(self.count, at, signs)
        np.add.at(self.keys, at, np.tile(keys, 3) * factor)
        np.add.at(self.checks, at, np.tile(mix(~keys), 3) * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, digest, sign) of all recovered digests, and which rows are empty afterwards."""
        owner = np.repeat(np.arange(len(self.cells)), 3 * self.cells)
        found: list[tuple[np.ndarray, ...]] = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            keys = self.keys[at] * self.count[at].astype(np.uint64)
            pure = mix(~keys) * self.count[at].astype(np.uint64) == self.checks[at]
            at, keys = at[pure], keys[pure]
            if not len(at):
                break
            _, once = np.unique(keys + mix(owner[at].astype(np.uint64)), return_index=True)
            rows, keys, sign = owner[at[once]], keys[once], self.count[at[once]]
            self.add(rows, keys, -sign)
            found.append((rows, keys, sign))
        left = np.bincount(owner, weights=(self.count != 0) | (self.keys != 0), minlength=len(self.cells)) > 0
        parts = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
        return *(np.concatenate(p) for p in parts), ~left


def fingerprints(rows: np.ndarray, keys: np.ndarray, n: int) -> list[str]:
    """The table of each row, with its number of paragraphs, as text."""
    tables = Tables(np.full(n, CELLS))
    tables.add(rows, keys, 1)
    cells = np.stack([tables.count.astype(np.uint64), tables.keys, tables.checks], axis=1).astype("<u8").reshape(n, -1)
    return [base64.b64encode(row.tobytes()).decode() for row in cells]


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, ...]:
    """(row, digest, sign) of the digests that only one side has: sign 1 for ``a``, -1 for ``b``."""
    cells, todo, found = np.full(n, CELLS), np.arange(n), []
    sizes = np.abs(np.bincount(a[0], minlength=n) - np.bincount(b[0], minlength=n))
    while len(todo):
        # Fewer cells than the two sides differ in number can't be enough.
        while (small := 3 * cells < sizes).any():
            cells[small] *= GROWTH
        number = np.full(n, -1)
        number[todo] = np.arange(len(todo))
        tables = Tables(cells[todo])
        for (rows, keys), sign in ((a, 1), (b, -1)):
            chosen = number[rows] >= 0
            tables.add(number[rows[chosen]], keys[chosen], sign)
        rows, keys, sign, done = tables.peel()
        whole = done[rows]
        found.append((todo[rows[whole]], keys[whole], sign[whole]))
        todo = todo[~done]
        cells[todo] *= GROWTH
    return tuple(np.concatenate(p) for p in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Share of all paragraphs, of both sides together, that both sides have; 1 for two empty texts."""
    both = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    differ = np.bincount(differences(a, b, n)[0], minlength=n)
    return np.where(both > 0, 1 - differ / np.maximum(both, 1), 1.0)


def compare_versions(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with fingerprints of their texts and the likeness of ``text`` to each other text.

    ``others`` maps a short name to a column.  For ``{"edited": column}`` the
    result has ``fingerprint``, ``edited_fingerprint`` and ``near_edited``.
    The text columns themselves are dropped.  A null text is an empty one.
    Equal texts have equal fingerprints.
    """
    texts = [text, *others.values()]
    keep = [c for c in rows.columns if c not in texts]
    names = ["fingerprint", *[f"{n}_fingerprint" for n in others], *[f"near_{n}" for n in others]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(len(keep))):
                n = end - first
                sides = [digests(data, offsets)]
                for j in range(len(others)):
                    sides.append(_all_digests(batch.column(len(keep) + 1 + j).slice(first, n)))
                yield pa.record_batch(
                    [c.slice(first, n) for c in batch.columns[:len(keep)]]
                    + [pa.array(fingerprints(*side, n)) for side in sides]
                    + [pa.array(likeness(sides[0], side, n)) for side in sides[1:]], names=keep + names)

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    fields += [f"`{n}` {'double' if n.startswith('near_') else 'string'}" for n in names]
    return rows.select(*[F.col(f"`{c}`") for c in keep + texts]).mapInArrow(run, ", ".join(fields))


def _all_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [(first + rows, keys) for first, _, data, offsets in text_pieces(texts) for rows, keys in [digests(data, offsets)]]
    return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
