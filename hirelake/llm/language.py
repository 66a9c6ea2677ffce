"""Identify the language of whole texts, words first.

A word seen in training scores by its log frequency in each language.  Any other word
falls back to its longest known character n-grams: four characters, then three, two
and one.  The language with the highest total over the text wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hirelake.llm.text import WordVectors, annotate, numbered, restored

UNKNOWN = "und"
# Training documents of each language; enough for stable frequencies of common words,
# and a bound on the model that is sent to the executors.
DOCUMENTS_PER_LANGUAGE = 2000
LONGEST_GRAM = 4

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Languages, and the log frequency of words and of character n-grams in each."""

    languages: list[str]
    words: tuple[dict[str, int], np.ndarray]
    grams: tuple[dict[str, int], np.ndarray]


def _log_frequencies(rows: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    terms = {term: i for i, term in enumerate(sorted({row["term"] for row in rows}))}
    counts = np.full((len(terms) + 1, len(languages)), 0.1)
    place = {language: i for i, language in enumerate(languages)}
    for row in rows:
        counts[terms[row["term"]], place[row["lang"]]] += row["n"]
    return terms, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_language_model(labelled: DataFrame, *, text: str = "text", lang: str = "lang",
                       documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a sample of documents whose ``lang`` is known.

    About ``documents_per_language`` documents of each language are taken, by a hash of
    the text, so that the same table gives the same model.  Rows without text or
    language are passed over; without any other row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = F.lit(0.0)
    for row in rows.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"],
                       min(1.0, documents_per_language / row["count"])).otherwise(share)
    seen = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
            .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
            .groupBy("lang", "term").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - size + 1)),
                    lambda at, size=size: F.substr(padded, at, F.lit(size)))
        for size in range(1, LONGEST_GRAM + 1)]))
    found = seen.where("n > 1").collect()
    pieces = (seen.select("lang", "n", F.explode(grams).alias("term"))
              .groupBy("lang", "term").agg(F.sum("n").alias("n")).where("n > 1").collect())
    languages = sorted({row["lang"] for row in pieces})
    found = [row for row in found if row["lang"] in languages]
    return LanguageModel(languages, _log_frequencies(found, languages),
                         _log_frequencies(pieces, languages))


def _unseen(model: LanguageModel):
    grams, frequencies = model.grams

    def vector(word: str) -> np.ndarray:
        padded = f" {word} "
        for size in range(LONGEST_GRAM, 0, -1):
            rows = [row for i in range(len(padded) - size + 1)
                    if (row := grams.get(padded[i:i + size])) is not None]
            if rows:
                return frequencies[rows].mean(axis=0)
        return frequencies[-1]

    return lambda words: np.array([vector(word) for word in words])


def identify_language(docs: DataFrame, model: LanguageModel, *, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and 0.  Columns of these names are
    replaced; ``keep`` limits the other columns that are carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        vectors = WordVectors(*known.words, _unseen(known))

        def work(texts):
            predicted, scores = [], []
            texts = [_WORD.findall(value.lower()) if value else [] for value in texts]
            vectors.learn(texts)
            for found in texts:
                if not known.languages or not any(c.isalpha() for word in found for c in word):
                    predicted.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = vectors.of(found).sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                predicted.append(known.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            return predicted, scores

        return work

    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return annotate(docs, fields, start, [text], keep)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents, by id, that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognized, with their columns.

    Texts without letters, and those for which no language is more likely than all
    others together, are dropped.
    """
    model = fit_language_model(docs.where(~held_out()))
    plain, names = numbered(docs)
    found = identify_language(plain, model, text=names["text"])
    return restored(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)), names)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language and whether training left it out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
