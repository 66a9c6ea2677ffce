"""Fingerprints of texts that tell how two versions differ, without the texts.

A fingerprint is an invertible Bloom lookup sketch: the digest of each passage is added,
by exclusive or, to three cells.  Subtracting the sketches of two versions cancels all
passages that they share.  A cell in which one digest is left reveals it; taking that
digest out of its other cells reveals more, until all differing digests are known.
Where that gets stuck, it is tried again with larger sketches.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from hirelake.llm.text import annotate

# Odd factors, one for each row of cells.
_ROWS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)
# A digest ends with check bits, made from its others: they tell it from several in a cell.
_CHECK_BITS = np.uint64(24)
_PASSAGE = re.compile(r"[^\n.!?]+")


def _with_check(values: np.ndarray) -> np.ndarray:
    upper = values >> _CHECK_BITS
    return (upper << _CHECK_BITS) | ((upper * np.uint64(0xD6E8FEB86659FD93)) >> (np.uint64(64) - _CHECK_BITS))


def passage_digests(text: str | None) -> np.ndarray:
    """A digest of each different sentence or line; white space and marks around it do not count."""
    passages = {passage.strip() for passage in _PASSAGE.findall(text or "")} - {""}
    hashes = [xxhash.xxh3_64_intdigest(passage.encode("utf-8", "replace")) for passage in passages]
    return np.unique(_with_check(np.array(hashes, np.uint64)))


class Sketches:
    """Sketches of many texts at once; each has three rows of ``widths`` cells.

    Widths are powers of two, so that a sketch can be folded to a smaller one.
    """

    def __init__(self, widths: np.ndarray):
        self.widths = widths
        self.starts = np.concatenate([[0], np.cumsum(3 * widths)])
        self.owners = np.repeat(np.arange(len(widths)), 3 * widths)
        self.cells = np.zeros(self.starts[-1], np.uint64)

    def toggle(self, owners: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Add digests to their owners' sketches, or take them out; returns the cells."""
        width = self.widths[owners]
        places = ((digests * _ROWS) >> np.uint64(32)).astype(np.int64) & (width - 1)
        places += self.starts[owners] + np.arange(3)[:, None] * width
        np.bitwise_xor.at(self.cells, places, np.broadcast_to(digests, places.shape))
        return places

    def add_folded(self, other: Sketches) -> None:
        """Subtract sketches that are as wide as these or wider."""
        row, column = np.divmod(np.arange(len(other.cells)) - other.starts[other.owners],
                                other.widths[other.owners])
        width = self.widths[other.owners]
        np.bitwise_xor.at(
            self.cells, self.starts[other.owners] + row * width + (column & (width - 1)), other.cells)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owners and digests of what the sketches hold, and which of them got stuck."""
        found, look = [], np.arange(len(self.cells))
        for _ in range(1000):
            values = self.cells[look]
            alone = (values != 0) & (values == _with_check(values))
            owners, digests = self.owners[look[alone]], values[alone]
            order = np.lexsort((digests, owners))
            owners, digests = owners[order], digests[order]
            new = np.ones(len(digests), bool)
            new[1:] = (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])
            found.append((owners[new], digests[new]))
            if not new.any():
                break
            look = np.unique(self.toggle(*found[-1]))
        owners, digests = map(np.concatenate, zip(*found))
        return owners, digests, np.bitwise_or.reduceat(self.cells, self.starts[:-1]) != 0


def _width_for(counts: np.ndarray) -> np.ndarray:
    """The power of two that leaves three cells for two digests or more."""
    return 1 << np.ceil(np.log2(np.maximum(counts, 2) / 2)).astype(np.int64)


def _reveal(owners: np.ndarray, digests: np.ndarray, counts: np.ndarray):
    """Sketches just large enough to reveal all digests, a few at a time.

    Those that get stuck are tried again with twice the width.  Yields which sketches are
    done, their cells before peeling, and the owners and digests that these revealed.
    """
    todo, widths = np.arange(len(counts)), _width_for(counts)
    while len(todo):
        made, inside = Sketches(widths[todo]), np.isin(owners, todo)
        made.toggle(np.searchsorted(todo, owners[inside]), digests[inside])
        cells = made.cells.copy()
        found, revealed, stuck = made.peel()
        whole = ~stuck[found]
        yield ([(todo[i], cells[made.starts[i]:made.starts[i + 1]]) for i in np.flatnonzero(~stuck)],
               todo[found[whole]], revealed[whole])
        todo = todo[stuck]
        widths[todo] *= 2


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """For each text its number of different passages, and a sketch that reveals them all."""
    digests = [passage_digests(text) for text in texts]
    counts = np.array([len(found) for found in digests], np.int64)
    marks = [""] * len(texts)
    for done, _, _ in _reveal(np.repeat(np.arange(len(texts)), counts), np.concatenate(digests), counts):
        for place, cells in done:
            marks[place] = f"{counts[place]}:{base64.b64encode(cells.tobytes()).decode()}"
    return marks


def _read(marks: Sequence[str]) -> tuple[np.ndarray, Sketches]:
    counts, cells = zip(*[mark.split(":") for mark in marks])
    cells = [np.frombuffer(base64.b64decode(each), np.uint64) for each in cells]
    sketches = Sketches(np.array([len(each) // 3 for each in cells], np.int64))
    sketches.cells = np.concatenate(cells)
    return np.array(counts, np.int64), sketches


def differing_passages(ones: Sequence[str], others: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each pair of fingerprints the digests of the passages that only one text has,
    and the number of different passages of both, counted for each."""
    (first, left), (second, right) = _read(ones), _read(others)
    difference = Sketches(np.minimum(left.widths, right.widths))
    difference.add_folded(left)
    difference.add_folded(right)
    owners, digests, stuck = difference.peel()
    parts = [(owners[~stuck[owners]], digests[~stuck[owners]])]
    if stuck.any():
        # Too many differences for the smaller sketch: larger ones are made of the digests
        # that each fingerprint reveals by itself.
        both = [side.peel()[:2] for side in (left, right)]
        owners, digests = map(np.concatenate, zip(*both))
        again = stuck[owners]
        numbers = np.cumsum(stuck) - 1
        for _, found, revealed in _reveal(numbers[owners[again]], digests[again], (first + second)[stuck]):
            parts.append((np.flatnonzero(stuck)[found], revealed))
    owners, digests = map(np.concatenate, zip(*parts))
    order = np.argsort(owners, kind="stable")
    ends = np.cumsum(np.bincount(owners, minlength=len(ones)))
    return np.split(digests[order], ends[:-1]), first + second


def likeness(ones: Sequence[str], others: Sequence[str]) -> tuple[list[float], list[int]]:
    """For each pair the share of all different passages that both have, and how many
    only one has.  Two texts without passages are alike."""
    differing, totals = differing_passages(ones, others)
    counts = [len(found) for found in differing]
    return [float((total - count) / (total + count)) if total else 1.0
            for total, count in zip(totals, counts)], counts


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add fingerprints of whole texts; ``columns`` names the new column of each text column.

    Null and empty texts have the fingerprint of a text without passages.  Columns with
    the new names are replaced; ``keep`` limits the others.
    """
    fields = StructType([StructField(name, StringType()) for name in columns.values()])
    return annotate(docs, fields, lambda: lambda *texts: [
        fingerprints(column) for column in texts], list(columns), keep)


def compare_fingerprints(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Add ``likeness`` (0 to 1) of two columns of fingerprints, and ``n_differing`` passages.

    Both are null where a fingerprint is.
    """
    def compare(left, right):
        known = [i for i, pair in enumerate(zip(left, right)) if None not in pair]
        found = [None] * len(left), [None] * len(left)
        if known:
            for column, values in zip(found, likeness([left[i] for i in known], [right[i] for i in known])):
                for i, value in zip(known, values):
                    column[i] = value
        return found

    fields = StructType([StructField("likeness", DoubleType()), StructField("n_differing", LongType())])
    return annotate(pairs, fields, lambda: compare, [one, other])
