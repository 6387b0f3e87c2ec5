"""Personal data against a plain Python search by the same rules."""

import hashlib
import re
import time

import pytest

from salarium.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    total = 0
    for i, c in enumerate(reversed(re.sub("[^0-9]", "", value))):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def certain_spans(text):
    digits = lambda v: len(re.sub("[^0-9]", "", v))
    rules = (
        ("email", EMAIL, lambda v: True),
        ("ip", IP, lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", CARD, lambda v: 16 <= digits(v) <= 19 and luhn(v)),
        ("phone", PHONE, lambda v: 8 <= digits(v) <= 15),
    )
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in rules for m in p.finditer(text or "") if ok(m[0])]


# All numbers and addresses are made up for the test.
ODD = [
    None,
    "",
    "a@b.c_d@e.f.g, x@y z@@q.r a.b@c-d.e.",
    "x" * 30000 + "@" + "y" * 30000 + ".z",
    "1" * 40000,
    "1 2-3" * 9000,
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.1.1 1.2.3.99999999999",
    "é😀 4539 1488 0343 6467 and 4539-1488-0343-6468; 4539148803436467000",
    "+1 (555) 010-9999 +1 +12 +4930-1234567890123456 ++49 30 123456.",
    "+49 30 1234567\n+49 30 1234567",
    "IBAN DE89 3704 0044 0532 0130 00 and DE88370400440532013000",
    "SSN 078-05-1120 but order 078-05-1121",
]


def check(rows):
    for text, spans in rows:
        got = [f"{s.kind}:{s.start}:{s.end}" for s in spans]
        certain = [g for g in got if g.split(":")[0] in ("email", "ip", "card", "phone")]
        assert certain == certain_spans(text), (text or "")[:80]
        assert all(0 < s.score <= 1 for s in spans)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    rows = pii.find_personal_data(docs).select("text", "pii").collect()
    check(rows)
    extra = {r.text: [(s.kind, r.text[s.start : s.end]) for s in r.pii if s.kind in ("iban", "ssn")] for r in rows}
    assert extra[ODD[-2]] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert ("ssn", "078-05-1120") in extra[ODD[-1]]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers with made-up words behind them.
    texts = ["IBAN DE89370400440532013000 BIC COBADEFFXXX", "IBAN GB82 WEST 1234 5698 7654 32 EUR 500"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pii.redact(docs).collect()] == ["IBAN [IBAN] BIC COBADEFFXXX", "IBAN [IBAN] EUR 500"]


def test_very_many_numbers_take_linear_time(spark):
    text = " x ".join(str(n) for n in range(100_000, 500_000))
    docs = spark.createDataFrame([(text + " jo@ex.org",)], "text string")
    begin = time.monotonic()
    spans = pii.find_personal_data(docs).first().pii
    assert [s.kind for s in spans] == ["email"]
    assert time.monotonic() - begin < 60


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_matches_a_plain_search(spark, data_root, tables):
    texts = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()
    report = {r.doc_id: r for r in pii.personal_data_report(spark, f"{data_root}/{tables}").collect()}
    assert len(report) == len(texts)
    for doc_id, text in texts:
        spans = certain_spans(text)
        assert report[doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert report[doc_id].n_email == sum(s.startswith("email") for s in spans)
        assert report[doc_id].n_card == sum(s.startswith("card") for s in spans)


def test_redaction(spark):
    texts = ["mail jo@ex.org now +1 555 010 9999", "none here", None, "é 1.2.3.4@ex.org"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, kind string")
    got = [r.text for r in pii.redact(docs).collect()]
    assert got == ["mail [EMAIL] now [PHONE]", "none here", None, "é [IP]"] or got[3] == "é [EMAIL]"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert pii.redact(pii.find_personal_data(docs)).collect() == []
