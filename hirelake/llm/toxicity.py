"""Score texts for toxicity with a subsequence string kernel and a linear machine.

Two words are alike in so far as they share subsequences of three characters; a gap
inside a subsequence lowers its weight, so "id.iot" stays close to "idiot".  Words that
mark toxic documents in training serve as Nyström landmarks.  A sentence is described by
its best likeness to each landmark, and a support vector machine trained on labelled
sentences scores it.  A text is as toxic as its most toxic sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from hirelake.llm.language import held_out
from hirelake.llm.text import WordVectors, annotate

# Labelled documents of each label to learn from: a bound on the training work.
DOCUMENTS_PER_LABEL = 3000
# This and the next four values were chosen by cross-validation among training documents.
LANDMARKS = 96
GAP_WEIGHT = 0.9
# Characters from the first to the last of a subsequence, at most: one may be put in after each letter.
REACH = 5
SHARPNESS = 5
# Words less like any landmark count as not like it: raised, their likeness is nearly 0.
LEAST_LIKENESS = 0.5
# Put before each word, so that how a word begins counts as well.
WORD_START = "^"

_SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")
_SPACED_LETTERS = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


class Landmarks:
    """Likeness of words to each landmark word, by the subsequences that they share.

    The kernel is raised to ``SHARPNESS``, which is again a kernel: it keeps words that
    share nearly everything apart from those that merely share common syllables.
    """

    def __init__(self, landmarks: Sequence[str]):
        letters = sorted(set("".join(landmarks)) | {WORD_START})
        self.size = len(letters) + 1
        self.letter = np.zeros(0x110000, np.int64)
        for number, character in enumerate(letters, 1):
            self.letter[ord(character)] = number
        self.row = np.zeros(self.size ** 3, np.int64)
        word, key, weight, scale = self._subsequences(landmarks)
        scale = np.sqrt(scale ** 2 + self._repeated(word, key, weight, len(landmarks)))
        met, rows = np.unique(key, return_inverse=True)
        self.row[met] = np.arange(1, len(met) + 1)
        self.table = np.zeros((len(met) + 1, len(landmarks)), np.float32)
        np.add.at(self.table, (rows + 1, word), weight / scale[word])
        self.most = self.table.max(axis=1)

    def _subsequences(self, words: Sequence[str]):
        """Word, key and weight of each subsequence of known letters; scale of each word."""
        lengths = np.array([len(word) + 1 for word in words])
        text = np.frombuffer("".join([WORD_START + word for word in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters, owner = self.letter[text], np.repeat(np.arange(len(words)), lengths)
        parts, scale = [], np.zeros(len(words))
        for last in range(2, REACH):
            weight = GAP_WEIGHT ** (last - 2)
            scale += (last - 1) * np.maximum(lengths - last, 0) * weight ** 2
            inside = (owner[last:] == owner[:-last]) & (letters[last:] > 0) & (letters[:-last] > 0)
            first = np.flatnonzero(inside)
            for middle in range(1, last):
                at = first[letters[first + middle] > 0]
                key = (letters[at] * self.size + letters[at + middle]) * self.size + letters[at + last]
                parts.append((owner[at], key, np.full(len(at), weight)))
        return *map(np.concatenate, zip(*parts)), np.sqrt(np.maximum(scale, 1))

    def _repeated(self, owner: np.ndarray, key: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
        """What subsequences that a word holds more than once add to its kernel with itself."""
        each, place = np.unique(owner * self.size ** 3 + key, return_inverse=True)
        together = np.bincount(place, weight) ** 2 - np.bincount(place, weight ** 2)
        return np.bincount(each // self.size ** 3, together, count)

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """A row for each word, a column for each landmark: 1 for the landmark itself."""
        words = [word.strip(_EDGES) for word in words]
        made = np.zeros((len(words), self.table.shape[1]), np.float32)
        owner, key, weight, scale = self._subsequences(words)
        rows = self.row[key]
        # No likeness can exceed the sum of what each subsequence adds at most.
        highest = np.bincount(owner, weight * self.most[rows], len(words)) / scale
        shared = np.flatnonzero((rows > 0) & (highest[owner] > LEAST_LIKENESS))
        shared = shared[np.argsort(owner[shared], kind="stable")]
        if len(shared):
            near = np.isin(owner, owner[shared])
            scale = np.sqrt(scale ** 2 + self._repeated(owner[near], key[near], weight[near], len(words)))
            at, first = np.unique(owner[shared], return_index=True)
            each = self.table[rows[shared]] * (weight[shared] / scale[owner[shared]])[:, None].astype(np.float32)
            made[at] = np.add.reduceat(each, first)
        return made ** SHARPNESS


def split_sentences(text: str | None) -> list[list[str]]:
    """Words of each sentence, in lower case; letters set apart by spaces form one word."""
    if not text:
        return []
    text = _SPACED_LETTERS.sub(lambda found: found.group().replace(" ", ""), text.lower())
    return [found for part in _SENTENCE_END.split(text) if (found := part.split())]


class SentenceFeatures:
    """Describes sentences by the best likeness of their words to each landmark."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = Landmarks(landmarks)
        self.vectors = WordVectors({}, np.zeros((1, len(landmarks)), np.float32), self.landmarks.likeness)

    def of(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """For each text a row for each sentence with a word like a landmark, after one of
        zeros, which stands for all other sentences."""
        split = [split_sentences(text) for text in texts]
        self.vectors.learn(found for sentences in split for found in sentences)
        number, none = self.vectors.rows, self.vectors.base
        for sentences in split:
            rows = np.array([number[word] for found in sentences for word in found], np.int64)
            marked = np.flatnonzero(rows)
            if not len(marked):
                yield none
                continue
            sentence = np.repeat(np.arange(len(sentences)), [len(found) for found in sentences])[marked]
            starts = np.flatnonzero(np.diff(sentence, prepend=-1))
            yield np.vstack([none, np.maximum.reduceat(self.vectors.matrix[rows[marked]], starts)])


@dataclass
class ToxicityModel:
    """Landmark words, and the weights, bias and calibration of the linear machine."""

    landmarks: list[str]
    weights: np.ndarray
    slope: float
    offset: float


def _machine(features: np.ndarray, labels: np.ndarray, steps: int = 1500, penalty: float = 1e-3):
    """Weights and bias of a linear support vector machine, both labels weighing the same."""
    sign = np.where(labels, 1.0, -1.0)
    balance = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum()))
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = mean = np.zeros(inputs.shape[1])
    for step in range(1, steps + 1):
        inside = sign * (inputs @ weights) < 1
        gradient = penalty * weights - (balance * sign * inside) @ inputs
        weights = weights - gradient * 10 / step ** 0.5
        mean = mean + (weights - mean) / step
    return mean


def _calibration(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                 steps: int = 1000) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the weighted margins."""
    slope, offset = 1.0, 0.0
    for _ in range(steps):
        error = weights * (1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))) - labels)
        slope -= (error * margins).sum()
        offset -= error.sum()
    return float(max(slope, 0.1)), float(offset)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, *, text: str = "text",
                       doc_id: str = "doc_id", label: str = "toxic",
                       documents_per_label: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Learn from a sample of labelled documents.

    About ``documents_per_label`` documents with label 1 and with label 0 are taken by a
    hash of their id.  In a toxic document only the sentence most like the landmarks
    counts as toxic; in a clean one the same sentence is the hardest clean example.
    Null labels are passed over.  Unless both labels occur, every text will score 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(doc_id, F.col(label).alias("_toxic"))
    counts = {row["_toxic"]: row["count"] for row in known.groupBy("_toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel([""], np.zeros(2), 1.0, -100.0)
    share = F.when(F.col("_toxic") == 1, documents_per_label / counts[1]).otherwise(documents_per_label / counts[0])
    sample = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded by its parameter, so the documents need no shuffle to meet it.
    rows = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(sample), doc_id)
    met = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    toxic, clean = (F.col(c) / min(documents_per_label, counts[i]) for c, i in (("toxic", 1), ("clean", 0)))
    marking = (rows.select("_toxic", met.alias("word")).where(F.length("word") > 2)
               .groupBy("word").agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean"))
               .where((toxic > 10 * clean) & (F.col("toxic") > 2))
               .orderBy(((toxic - clean) ** 2 / (toxic + clean)).desc(), "word").limit(LANDMARKS).collect())
    landmarks = [row["word"] for row in marking]
    if not landmarks:
        return ToxicityModel([""], np.zeros(2), 1.0, -100.0)

    def start():
        features = SentenceFeatures(landmarks)

        def work(texts):
            return [[rows[rows.max(axis=1).argmax()].tobytes() for rows in features.of(texts)]]

        return work

    examples = annotate(rows, StructType([StructField("sentence", BinaryType())]), start, keep=["_toxic"]).collect()
    features = np.array([np.frombuffer(row["sentence"], np.float32) for row in examples], np.float64)
    marks = np.array([row["_toxic"] == 1 for row in examples])
    # Nyström: the inverse root of the landmarks' own kernel makes the features' inner
    # products approximate the kernel; folded into the weights, it costs nothing later.
    kernel = Landmarks(landmarks)
    own = kernel.likeness(landmarks).astype(np.float64)
    values, axes = np.linalg.eigh((own + own.T) / 2)
    root = axes / np.sqrt(np.maximum(values, 1e-2)) @ axes.T
    # Landmarks with a character put in stand beside the toxic examples, and weigh as much.
    disguised = kernel.likeness([f"{word[:len(word) // 2]}.{word[len(word) // 2:]}" for word in landmarks])
    disguised = np.resize(disguised, (max(marks.sum(), len(landmarks)), len(landmarks)))
    features = np.vstack([features, disguised])
    marks = np.append(marks, np.ones(len(disguised), bool))
    machine = _machine(features @ root, marks)
    weights = np.append(root @ machine[:-1], machine[-1])
    # The sample evens out rare labels; scores should reflect how common they are.
    common = np.where(marks, 2 * counts[1] / marks.sum(), counts[0] / max(1, (~marks).sum()))
    curve = _calibration(features @ weights[:-1] + weights[-1], marks, common / common.sum())
    return ToxicityModel(landmarks, weights, *curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of one half on).

    Null and empty texts score as a sentence without any marked word.  Columns of these
    names are replaced; ``keep`` limits the other columns that are carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        features = SentenceFeatures(known.landmarks)

        def work(texts):
            margins = np.array([(rows @ known.weights[:-1]).max() for rows in features.of(texts)])
            scores = 1 / (1 + np.exp(-np.clip(
                known.slope * (margins + known.weights[-1]) + known.offset, -700, 700)))
            return scores.tolist(), (scores >= 0.5).astype(int).tolist()

        return work

    fields = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return annotate(docs, fields, start, [text], keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and whether training left it out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity_model(docs, labels.where(~held_out()))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
