"""Find and redact personal data: email and IP addresses, card and phone numbers.

Strict patterns find the usual forms; what they find is always kept.  Looser patterns
propose further spans, which may overlap: "jo at example dot org", numbers with unusual
separators.  Boosted trees score these by their format and by the words before them, and
a threshold for each kind selects among them.  Each kind has its own trees, so a rare one
is learned as well as a frequent one.  They are trained on the whole corpus itself: on its
own personal data, rewritten to looser forms, against spoiled copies of it and what the
loose patterns meet that cannot be personal data.  Their other matches may be real and
count as neither.  The trees run as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.text import numbered, others, quoted

KINDS = ("email", "ip", "card", "phone")
# For each kind.
TREES = 30
RATE = 0.3
# Of the loose spans selected in training, so many must be personal data.
PRECISION = 0.95
CONTEXT = 24

# What a text must hold for the pattern after it to be tried.  Possessive parts keep long
# runs of one kind of character from being searched again from each place.
_STRICT = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT, _DOT = r"(?: ?[\[(]at[\])] ?| at )", r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_LOOSE = {
    "email": (r"[\[( ]at[\]) ]", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}" + _AT
              + r"[A-Za-z0-9-]{1,63}(?:" + _DOT + r"[A-Za-z0-9-]{2,63}){1,4}(?![A-Za-z0-9-])"),
    "ip": (r"[0-9](?:[\[(]| dot )", r"(?<![\w.])[0-9]{1,3}(?:(?:[\[(](?:\.|dot)[\])]| dot )[0-9]{1,3}){3}(?![\w.])"),
    "card": (r"[0-9]{4}[./_-][0-9]", r"(?<![\w.])[0-9]{4}(?:[./_-][0-9]{2,7}){2,4}(?!\w)"),
    "phone": (r"[0-9]\)?[ ./-]", r"(?<![\w+.,-])\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?!\w)"),
}
_CUE = {"email": r"mail|contact|write|reach", "ip": r"\bip\b|host|server|address", "card": r"card|visa|credit|account",
        "phone": r"phone|\btel|call|mobile|fax|contact"}
_FOIL = r"[$€£#=]|\b(?:no|nr|id|page|version|order|item|isbn|price|total|date)\b"
_DOMAINS = r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$"
# A year with two numbers that can be its month and day, before or after them.
_PART = "(?:0?[1-9]|[12][0-9]|3[01])"
_DATE = (rf"^(?:(?:19|20)[0-9]{{2}}([./-]){_PART}\1{_PART}|{_PART}([./-]){_PART}\2(?:19|20)[0-9]{{2}})(?![0-9])")
_ISBN = r"^97[89](?:[ -][0-9]+){3}[ -][0-9]$"
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _above_255(part: Column) -> Column:
    """Whether a run of digits of any length is a number above 255."""
    return F.coalesce(part.try_cast("long") > 255, F.lit(True))


def _valid(kind: str, value: Column) -> Column:
    """Whether what a strict pattern matched is of that kind."""
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _possible(kind: str, value: Column) -> Column:
    """Whether what a loose pattern matched has as many digits as that kind can have."""
    fewest, most = {"card": (12, 19), "phone": (7, 15)}.get(kind, (0, 99))
    return F.length(_digits(value)).between(fewest, most)


def _refuted(rank: Column, value: Column, before: Column) -> Column:
    """Whether what a loose pattern matched cannot be of its kind, by its own form or name."""
    parts = F.filter(F.split(value, "[^0-9]+"), lambda part: part != "")
    return (F.when(rank == KINDS.index("email"), value.rlike(r"[^A-Za-z0-9-][0-9][A-Za-z0-9-]*$"))
            .when(rank == KINDS.index("ip"), F.exists(parts, _above_255))
            .when(rank == KINDS.index("card"), ~F.call_function("luhn_check", _digits(value)))
            .otherwise(value.rlike(_DATE) | value.rlike(_ISBN) | before.rlike(r"\bv(?:ersion)?[ .:]*$")))


def _located(text: Column, kind: str, needed: str, pattern: str, valid) -> Column:
    """Matches of a pattern with their places in code points, in order."""
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("length"),
                                    value.alias("value")))
    none = F.array().cast(_SPAN)
    found = F.aggregate(
        pairs, F.struct(F.lit(0).alias("upto"), none.alias("spans")),
        lambda done, pair: F.struct(
            (done["upto"] + pair["gap"] + pair["length"]).alias("upto"),
            F.when(pair["value"].isNotNull() & valid(kind, pair["value"]), F.concat(done["spans"], F.array(F.struct(
                (done["upto"] + pair["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                (done["upto"] + pair["gap"] + pair["length"]).alias("end"), pair["value"].alias("value")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.when(text.rlike(needed), found).otherwise(none)


def _strict(text: Column) -> Column:
    return F.array_sort(F.concat(*[_located(text, kind, *_STRICT[kind], _valid) for kind in KINDS]))


def _proposed(text: Column, strict: Column) -> Column:
    """What the loose patterns find apart from the strict spans."""
    every = F.concat(*[_located(text, kind, *_LOOSE[kind], _possible) for kind in KINDS])
    return F.filter(every, lambda span: ~F.exists(
        strict, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])))


def _before(text: Column, start: Column) -> Column:
    return F.lower(F.substr(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT))))


def _features(rank: Column, value: Column, before: Column) -> list[Column]:
    """Format and context of a span, as small whole numbers."""
    digits = _digits(value)
    cue = F.lit(False)
    for number, kind in enumerate(KINDS):
        cue = cue | ((rank == number) & before.rlike(_CUE[kind]))
    parts = F.filter(F.split(value, "[^0-9]+"), lambda part: part != "")
    return [column.cast("int") for column in (
        rank, F.least(F.length(digits), F.lit(20)), F.least(F.size(parts), F.lit(8)),
        F.coalesce(F.call_function("luhn_check", digits), F.lit(False)), F.exists(parts, _above_255),
        value.rlike(_DOMAINS), value.rlike(r"[\[(]|dot"), value.rlike(r"[/_]"), value.rlike(r"^(?:19|20)[0-9]{2}\D"),
        cue, before.rlike(_FOIL))]


@dataclass
class SpanModel:
    """Boosted trees over the features of a span and the least score, both for each kind.

    A tree is a feature and a limit, then for values above and up to the limit another
    feature and limit with the scores above and up to it.
    """

    trees: list[list[tuple]] = field(default_factory=lambda: [[] for _ in KINDS])
    least: list[float] = field(default_factory=lambda: [float("inf")] * len(KINDS))

    def score(self, features) -> Column:
        score = F.lit(0.0)
        for rank, trees in enumerate(self.trees):
            total = F.lit(0.0)
            for at, limit, above, upto in trees:
                inner = [F.when(features(f) > m, high).otherwise(low) for f, m, high, low in (above, upto)]
                total = total + F.when(features(at) > limit, inner[0]).otherwise(inner[1])
            score = F.when(features(0) == rank, total).otherwise(score)
        return score


def _split(table: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple:
    """The feature and limit that part the rows best, and the scores above and up to it."""
    best = (-1.0, 0, 0, 0.0, 0.0)
    for at in range(table.shape[1]):
        for limit in np.unique(table[:, at])[:-1] if len(table) else []:
            high = table[:, at] > limit
            sums = [(slope[side].sum(), 1 + bend[side].sum()) for side in (high, ~high)]
            gain = sum(s * s / b for s, b in sums)
            if gain > best[0]:
                best = (gain, at, int(limit), *[float(RATE * s / b) for s, b in sums])
    if best[0] < 0:
        score = float(RATE * slope.sum() / (1 + bend.sum()))
        return 0, 0, score, score
    return best[1:]


def _boost(table: np.ndarray, right: np.ndarray, wrong: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    trees, scores = [], np.zeros(len(table))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-scores))
        slope, bend = right - (right + wrong) * chance, (right + wrong) * chance * (1 - chance)
        at, limit, *_ = _split(table, slope, bend)
        high = table[:, at] > limit
        above, upto = (_split(table[side], slope[side], bend[side]) for side in (high, ~high))
        trees.append((at, limit, above, upto))
        for side, (f, m, more, less) in ((high, above), (~high, upto)):
            scores[side] += np.where(table[side][:, f] > m, more, less)
    return trees, scores


def fit_span_model(docs: DataFrame, *, text: str = "text") -> SpanModel:
    """Train on the personal data of all documents.

    Only counts of equal features leave the executors, and these few rows are what the
    trees learn from, however large the corpus is.  A corpus without personal data gives a
    model that selects nothing beyond the strict patterns.
    """
    rows = (docs.select(F.col(quoted(text)).alias("text"))
            .withColumn("strict", _strict(F.col("text")))
            .withColumn("loose", _proposed(F.col("text"), F.col("strict"))))
    doc = F.xxhash64("text").alias("doc")
    known = rows.select("text", doc, F.explode("strict").alias("span")).select(
        "doc", "span.rank", "span.value", _before(F.col("text"), F.col("span.start")).alias("before"))
    value, digits = F.col("value"), _digits(F.col("value"))
    spelled = F.replace(F.replace(value, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
    plain = F.regexp_replace(spelled, "[0-9]", "")
    # With another last digit the check sum is wrong.
    miscounted = F.concat(F.regexp_replace(digits, ".$", ""),
                          F.translate(F.right(digits, F.lit(1)), "0123456789", "1234567890"))
    # For each kind: looser spellings of the same, and spoiled copies.
    rewritten = F.array(*[
        F.when(F.col("rank") == KINDS.index(kind), F.struct(made.alias("value"), F.lit(label).alias("label")))
        for kind, label, made in (
            ("email", 1, F.replace(value, F.lit("@"), F.lit(" at "))), ("email", 1, spelled), ("email", 1, plain),
            ("email", 1, F.regexp_replace(spelled, r"[0-9](?=.*\[at)", "")),
            ("email", 1, F.regexp_replace(spelled, r"[0-9](?!.*\[at)", "")),
            ("email", 0, F.regexp_replace(value, "@.*", " at hand.then")),
            ("email", 0, F.regexp_replace(plain, r" \[at.*", " at noon.it")),
            ("ip", 1, F.replace(value, F.lit("."), F.lit("[.]"))),
            ("ip", 0, F.concat(F.replace(value, F.lit("."), F.lit("[.]")), F.lit("999"))),
            ("card", 1, F.regexp_replace(digits, "(.{4})(?=.)", "$1.")),
            ("card", 0, F.regexp_replace(F.concat(F.lit("1"), digits), "(.{4})(?=.)", "$1.")),
            ("card", 0, F.regexp_replace(miscounted, "(.{4})(?=.)", "$1.")),
            ("phone", 1, F.regexp_replace(value, r"^\+", "")),
            ("phone", 1, F.regexp_replace(value, r"^\+[0-9]+[^0-9(]*", "")),
            ("phone", 0, F.regexp_replace(digits, "^.*(..)(..)$", "2019/$1/$2")),
            ("phone", 0, F.regexp_replace(digits, "^(.)(..)(..).*$", "$1.$2.$3 10.20")))])
    examples = known.select("doc", "rank", "before", F.inline(F.array_compact(rewritten))).unionByName(
        rows.select("text", doc, F.explode("loose").alias("span")).select(
            "doc", "span.rank", "span.value", _before(F.col("text"), F.col("span.start")).alias("before"),
            F.lit(0).alias("label")).where(_refuted(F.col("rank"), F.col("value"), F.col("before"))))
    features = _features(F.col("rank"), F.col("value"), F.col("before"))
    names = [f"f{i}" for i in range(len(features))]
    # Equal examples from several documents go to both halves.
    half = F.pmod(F.xxhash64("doc", "value", "before"), F.lit(2))
    counts = examples.select(*[f.alias(n) for f, n in zip(features, names)], "label", half.alias("half")).groupBy(names).agg(
        *[F.count_if((F.col("label") == label) & (F.col("half") == part)) for part in (0, 1) for label in (1, 0)]).collect()
    if not counts:
        return SpanModel()
    table = np.array([tuple(row) for row in sorted(counts)], np.int64)
    table, (right, wrong, sure, false) = table[:, :len(names)], table[:, len(names):].T
    model = SpanModel()
    for rank in range(len(KINDS)):
        own = table[:, 0] == rank
        model.trees[rank], scores = _boost(table[own], right[own], wrong[own])
        # The other half of the examples sets the threshold.
        for limit in np.unique(scores)[::-1]:
            taken = scores >= limit
            if sure[own][taken].sum() < PRECISION * (sure + false)[own][taken].sum():
                break
            level = scores == limit
            if sure[own][level].sum() > false[own][level].sum():
                model.least[rank] = float(limit) - 1e-9
    return model


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, *, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``strict_spans`` and ``spans``, which also holds the loose spans that were selected.

    Spans have ``kind``, ``start`` and ``end`` (code points, end exclusive) and are sorted
    by start, then in the order of ``KINDS``.  Spans of one kind never overlap.  Null
    texts have none.  Without a model one is trained on ``docs``.  Columns of these names
    are replaced; ``keep`` limits the others.
    """
    model = model or fit_span_model(docs, text=text)
    kept = others(docs.select(*[quoted(c) for c in keep]) if keep is not None else docs, ["strict_spans", "spans"])
    whole = F.col("_text")
    rows = (docs.select(*[F.col(quoted(c)) for c in kept], F.coalesce(F.col(quoted(text)), F.lit("")).alias("_text"))
            .withColumn("_strict", _strict(whole)).withColumn("_loose", _proposed(whole, F.col("_strict"))))

    def scored(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"),
                        span["value"].alias("value"),
                        F.array(*_features(span["rank"], span["value"], _before(whole, span["start"]))).alias("f"))

    def passing(span: Column) -> Column:
        least = F.element_at(F.array(*[F.lit(limit) for limit in model.least]), span["rank"] + 1)
        return F.struct(*[span[name].alias(name) for name in ("start", "rank", "end", "value")],
                        (model.score(lambda at: F.get(span["f"], F.lit(at))) - least).alias("margin"))

    selected = F.filter(F.transform(F.transform("_loose", scored), passing), lambda span: span["margin"] >= 0)
    # Where selected spans overlap, the surest stays; of equals the first.
    rows = rows.withColumn("_selected", selected)
    best = F.filter("_selected", lambda span: ~F.exists("_selected", lambda other: (
        (other["start"] < span["end"]) & (span["start"] < other["end"])
        & ((other["margin"] > span["margin"]) | ((other["margin"] == span["margin"])
           & (F.struct(other["start"], other["rank"]) < F.struct(span["start"], span["rank"])))))))
    plain = [F.transform(spans, lambda span: F.struct(
        *[span[name].alias(name) for name in ("start", "rank", "end")])) for spans in (F.col("_strict"), best)]
    named = lambda spans: F.transform(spans, lambda span: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1).alias("kind"),
        span["start"].alias("start"), span["end"].alias("end")))
    return rows.select(*[F.col(quoted(c)) for c in kept], named(plain[0]).alias("strict_spans"),
                       named(F.array_sort(F.concat(*plain))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of its ``spans`` replaced by its kind, as in "[EMAIL]"."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("parts")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["end"]).alias("upto"),
            F.when(span["start"] >= done["upto"], F.concat(done["parts"], F.array(
                F.substr(text, done["upto"] + 1, span["start"] - done["upto"]),
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))))
            .otherwise(done["parts"]).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["upto"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None, *, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    plain, names = numbered(docs)
    found = find_personal_data(plain, model, text=names[text])
    return found.select(*[
        (redacted(F.col(name), F.col("spans")) if column == text else F.col(name)).alias(column)
        for column, name in names.items()])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind the strict patterns find, a digest
    of where, and all spans that a redaction would replace."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    strict = F.col("strict_spans")
    return found.select(
        "doc_id", *[_count(strict, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(strict), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
