"""What the text operators share: words of a text, and columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Texts handled at once in a task: enough to spread the cost of a batch, few enough
# that a batch of very long texts fits in memory.
TEXTS_AT_ONCE = 256

# Lower-cases A-Z; every ASCII byte that is neither a letter nor a digit ends a word.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90
    else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128
    else 32
    for byte in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def others(docs: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``docs`` that none of ``names`` would replace."""
    taken = {name.lower() for name in names}
    return [column for column in docs.columns if column.lower() not in taken]


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under column names that clash with nothing, and the new name of each column."""
    names = {column: f"_own_{number}" for number, column in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns that :func:`numbered` renamed, under their own names."""
    return docs.select(*[F.col(new).alias(column) for column, new in names.items()])


def annotate(docs: DataFrame, fields: StructType,
             start: Callable[[], Callable[..., Sequence[Sequence]]],
             texts: Sequence[str] = ("text",), keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields``, computed from its text columns.

    ``start`` runs once in each task and returns a function that takes a list of
    values for each of ``texts`` and returns a list of values for each field.
    Columns in ``keep`` (default: all) are carried along; one that has the name of a
    new field is replaced.
    """
    carried = [c for c in (docs.columns if keep is None else keep)
               if c.lower() not in {name.lower() for name in fields.names}]
    # Batches go to Python under plain names, as Spark does not take names with dots there.
    schema = StructType([StructField(f"_kept_{i}", docs.schema[c].dataType) for i, c in enumerate(carried)] + list(fields))
    types = [to_arrow_type(field.dataType) for field in fields]
    source = docs.select(
        *[F.col(quoted(c)).alias(f"_kept_{i}") for i, c in enumerate(carried)],
        *[F.col(quoted(c)).alias(f"_text_{i}") for i, c in enumerate(texts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                columns = part.columns
                made = work(*[column.to_pylist() for column in columns[len(carried):]])
                yield pa.RecordBatch.from_arrays(
                    columns[:len(carried)]
                    + [pa.array(values, kind) for values, kind in zip(made, types)],
                    names=schema.names)

    return source.mapInArrow(run, schema).toDF(*carried, *fields.names)


class WordVectors:
    """Vectors of words, by word; those of unknown words are made when they are met.

    ``known`` gives the rows of ``matrix`` that stay, and ``make`` the vectors of a list
    of other words.  Vectors of zeros are not stored: they share row 0, which must be such a
    one if there are any.  Once more than ``room`` vectors or five times as many words are
    kept they are forgotten, so a task's memory stays bounded however many words it meets.
    """

    def __init__(self, known: dict[str, int], matrix: np.ndarray,
                 make: Callable[[list[str]], np.ndarray], room: int = 200_000):
        self.known, self.base, self.make, self.room = known, matrix, make, room
        self.rows, self.matrix, self.used = dict(known), matrix, len(matrix)

    def learn(self, found: Iterable[Iterable[str]]) -> None:
        """Make sure that every word of these texts has a vector."""
        if self.used - len(self.base) > self.room or len(self.rows) - len(self.known) > 5 * self.room:
            self.rows, self.matrix, self.used = dict(self.known), self.base, len(self.base)
        new = list(set().union(*found) - self.rows.keys())
        if not new:
            return
        made = self.make(new)
        filled = made.any(axis=1)
        upto = self.used + int(filled.sum())
        if upto > len(self.matrix):
            larger = np.zeros((max(upto, 2 * len(self.matrix)), self.matrix.shape[1]), self.matrix.dtype)
            larger[:self.used] = self.matrix[:self.used]
            self.matrix = larger
        self.matrix[self.used:upto] = made[filled]
        self.rows.update(zip(new, np.where(filled, self.used + np.cumsum(filled) - 1, 0).tolist()))
        self.used = upto

    def of(self, found: Sequence[str]) -> np.ndarray:
        """The vectors of learned words, one row each."""
        rows = self.rows
        return self.matrix[[rows[word] for word in found]]
