"""Find passages of benchmark items in documents, and drop contaminated documents.

Benchmark items are cut into windows of 13 consecutive words; an item with fewer
words is one window.  All windows of a length are searched at once by Wu-Manber
search over words: a table gives for each block of words how far the search may skip,
and windows that end in the block just read are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from hirelake.llm.text import annotate, numbered, others, restored, words

WINDOW_WORDS = 13
# Benchmark text searched in one pass; a larger benchmark takes several passes, so the
# tables sent to the executors stay bounded.
PASS_BYTES = 32 << 20

_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


class WindowSearch:
    """All occurrences of equally long word sequences in a text."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int, block: int = 3):
        self.length, self.block = length, min(block, length)
        self.free = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block:end]
                self.shift[key] = min(length - end, self.shift.get(key, self.free))
            self.ending[window[length - self.block:]][window] = items

    def find(self, text: tuple[bytes, ...]) -> Iterable[tuple[int, set[str]]]:
        """The end of each occurrence, and the items that the window belongs to."""
        end, size = self.length, len(text)
        while end <= size:
            block = text[end - self.block:end]
            skip = self.shift.get(block, self.free)
            if skip:
                end += skip
                continue
            items = self.ending[block].get(text[end - self.length:end])
            if items is not None:
                yield end, items
            end += 1


def searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """A search for each length of window that the benchmark items have."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = tuple(words(text))
        length = min(window, len(found))
        for first in range(len(found) - length + 1 if length else 0):
            by_length[length][found[first:first + length]].update([item] if item is not None else [])
    return [WindowSearch(dict(windows), length) for length, windows in by_length.items()]


def _passes(benchmark: DataFrame, item_id: str, text: str, pass_bytes: int) -> Iterable[list]:
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // pass_bytes
    for number in range(count):
        part = items if count == 1 else items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number)
        yield [tuple(row) for row in part.collect()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            window: int = WINDOW_WORDS, keep: list[str] | None = None,
                            pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where whole documents repeat windows of benchmark items.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted ids,
    as text, of the items that occur) and ``contaminated``: at least one word in twenty
    is hit.  A null or wordless document has no words and is clean; null, wordless or
    repeated items add nothing, and an item without an id marks words but is not
    listed.  Columns with these names are replaced; ``keep`` limits the others.
    """
    spark = docs.sparkSession
    kept = others(docs.select(*keep) if keep is not None else docs,
                  ["n_words", "n_hit", "items", "contaminated"])
    found, spans, names = docs, [], []
    for number, items in enumerate(_passes(benchmark, item_id, item_text, pass_bytes)):
        shared = spark.sparkContext.broadcast(items)

        def start(shared=shared):
            tables = searches(shared.value, window)

            def work(texts):
                counts, places, listed = [], [], []
                for value in texts:
                    found_words = tuple(words(value))
                    at, ids = [], set()
                    for table in tables:
                        last = -1
                        for end, owners in table.find(found_words):
                            ids |= owners
                            if at and last >= end - table.length:
                                at[-1]["end"] = end
                            else:
                                at.append({"start": end - table.length, "end": end})
                            last = end
                    counts.append(len(found_words))
                    places.append(at)
                    listed.append(sorted(ids))
                return counts, places, listed

            return work

        spans.append(f"_spans_{number}")
        names.append(f"_items_{number}")
        fields = StructType([StructField("_n_words", LongType()),
                             StructField(spans[-1], ArrayType(_SPAN)),
                             StructField(names[-1], ArrayType(StringType()))])
        found = annotate(found, fields, start, [text],
                         [*dict.fromkeys([*kept, text]), *spans[:-1], *names[:-1]])
    # Spans of several window lengths or passes may overlap: count each word once.
    hit = F.aggregate(
        F.array_sort(F.concat(*spans)),
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("hit")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["end"]).alias("upto"),
            (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["upto"], span["start"]))).alias("hit")),
        lambda done: done["hit"].cast("long"))
    return (found
            .select(*kept, F.col("_n_words").alias("n_words"), hit.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.concat(*names))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no, or next to no, benchmark text, with their columns."""
    plain, names = numbered(docs)
    return restored(find_benchmark_passages(plain, benchmark, text=names["text"]).where("NOT contaminated"), names)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that repeat benchmark text, and a digest of the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"),
                                    keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
