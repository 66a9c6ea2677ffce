"""Personal data is found where plain regular expressions find it, and redacted."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hirelake.llm.personal_data import SpanModel, find_personal_data, fit_span_model, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# All made up for the test.
TEXTS = ["mail a@b.c_d@e.fr or x.y+z@host-1.example.org.", "4111 1111 1111 1111, 4111 1111 1111 1112, 4111-1111-1111-1111",
         "+1 (980) 555-6268 and +12 34", "10.0.0.256 10.0.0.255 1.2.3.4.5.6.7.8 010.1.1.1", "\U0001F600 a@b.cd \U0001F600 +49 30 1234567",
         "a@b a@@b.c @b.c", "ip [.] 10[.]1[.]2[.]3", "write 1234567890123456789012@example.org",
         "see 12345678901234567890123.1.2.3 at 99999999999999999999999 dot 1 dot 2 dot 3"]


def luhn(digits):
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plainly(text):
    if not re.search("[@0-9]", text or ""):
        return []
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if {"email": True, "ip": all(int(part) < 256 for part in match.group().split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), rank, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_strict_spans_equal_plain_search(make_docs, odd_texts):
    texts = TEXTS + odd_texts
    found = {r.doc_id: r for r in find_personal_data(make_docs(texts), SpanModel()).collect()}
    for number, text in enumerate(texts):
        assert [tuple(span) for span in found[number].strict_spans] == plainly(text), text
        assert found[number].spans == found[number].strict_spans
        assert (found[number].text, found[number].score) == (text, "kept")


def test_trained_trees_add_rewritten_spans_and_leave_other_numbers(make_docs):
    known = [f"write to user{i}@mail{i % 7}.example.org or {i % 200}.{i % 99}.7.{i % 250} today" for i in range(300)]
    model = fit_span_model(make_docs(known + [f"built on 2019/{i % 12}/11 12.30" for i in range(100)]))
    texts = ["see 17[.]4[.]7[.]25 now", "we met at noon.Then", "built on 2019/03/11 12.30", None]
    redacted = [r.text for r in redact_personal_data(make_docs(texts), model).orderBy("doc_id").collect()]
    assert redacted == ["see [IP] now", *texts[1:]]


def test_loose_forms_are_redacted_where_they_are_the_usual_ones(make_docs):
    # All made up for the test.
    strict = [f"mail jo{i}@host{i % 7}.example.org or +1 (415) 555-{1000 + i} or 10.{i % 99}.7.{i % 250} now" for i in range(100)]
    loose = [f"so jo at example{i} dot org or (415) 555-{2000 + i} or 10[.]{i % 99}[.]2[.]{i % 250} now" for i in range(1000)]
    others = [f"built on 2019/{1 + i % 12}/11 12.30, not 10[.]{i}[.]2[.]999" for i in range(300)]
    texts = [loose[0], others[0]]
    redacted = redact_personal_data(make_docs(texts), fit_span_model(make_docs(strict + loose + others)))
    assert [r.text for r in redacted.orderBy("doc_id").collect()] == ["so [EMAIL] or [PHONE] or [IP] now", others[0]]


def test_a_kind_in_few_of_many_documents_is_learned(spark):
    # Made-up card numbers, in 16 of 400,000 documents; the others hold email addresses.
    cards = [next(c for c in (f"4{i:02}7467210607{i:02}{d}" for d in range(10)) if luhn(c)) for i in range(16)]
    cards = F.element_at(F.array(*map(F.lit, cards)), (F.col("id") / 25_000 + 1).cast("int"))
    docs = spark.range(400_000).select(F.when(F.col("id") % 25_000 == 7, F.concat(F.lit("paid by "), cards)).otherwise(
        F.concat(F.lit("mail jo"), "id", F.lit("@example.org"))).alias("text"))
    model = fit_span_model(docs)
    new = spark.createDataFrame([("paid by 4111.1111.1111.1111 or 4111.1111.1111.1112",)], "text string")
    assert redact_personal_data(new, model).first().text == "paid by [CARD] or 4111.1111.1111.1112"


def test_long_runs_of_digits_are_redacted_and_learned_from(make_docs):
    # Made-up addresses like those of automatic senders.
    texts = [f"write {10**22 + i}@example.org or {10**21 + i} at example.org" for i in range(50)]
    redacted = [r.text for r in redact_personal_data(make_docs(texts)).collect()]
    assert all(text.startswith("write [EMAIL] or ") for text in redacted)


def test_redaction_and_empty_tables(make_docs):
    docs = make_docs(["a@b.cd, +1 (980) 555-6268!", None, "", "clean"])
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert [r.text for r in redacted.orderBy("doc_id").collect()] == ["[EMAIL], [PHONE]!", None, "", "clean"]
    assert redact_personal_data(docs.limit(0)).count() == 0
