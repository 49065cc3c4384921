"""Personal data against plain patterns, on contact details made up for these tests."""

from __future__ import annotations

import hashlib
import re
import time

from pyspark.sql import functions as F

from skewlog.llm.personal_data import find_personal_data, report_personal_data
from skewlog.llm.text import running_totals

TEXTS = [
    None,
    "",
    "a@b.c%x@d.e 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111",
    "+1 (555) 010-1234 +49 30 1234567 ext. 5 +12",
    "漢字 👍 someone.else@example.com, +1 (555) 010-9999.",
    "x@y x@y.z. a@b-.c-d..e @f.g",
    " ".join(f"10.0.{i // 256}.{i % 256}" for i in range(20_000)),
    "w" * 50_000 + "@",
    "1 " * 30_000,
]


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
}


def expected(text):
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(FORMATS.items()):
        # The plain e-mail pattern is slow on very long words.
        if kind != "email" or len(text) < 50_000:
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(span for *_, span in sorted(found))


def test_known_formats_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    begin = time.time()
    for row in report_personal_data(docs).collect():
        spans = expected(TEXTS[row["doc_id"]] or "")
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest(), row["doc_id"]
        assert sum(row[f"n_{kind}"] for kind in FORMATS) == len(spans.split(",")) * bool(spans)
    assert time.time() - begin < 120


def test_words_that_announce_known_data_find_other_identifiers(spark):
    known = [f"The customer phone: +1 (555) 010-{1000 + i} is new." for i in range(8)]
    unknown = [f"Her customer phone: 555-01{10 + i} is old." for i in range(4)]
    # What the newly found identifiers share with others spreads no further than it should.
    others = [f"The order of {10_000 + i} pieces" for i in range(20)] + ["The invoice of 12345678"]
    docs = spark.createDataFrame(list(enumerate(known + unknown + others)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["found"]] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(known + unknown + others):
        wanted = [(20, 28)] if text in unknown else []
        assert found[i] == wanted, text


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "none"), (None, "1.2.3.4")], "doc_id long, text string")
    assert sorted(r["spans"] for r in report_personal_data(docs).collect()) == ["", "email:0:5", "ip:0:7"]
    assert report_personal_data(docs.limit(0)).count() == 0


def test_running_totals(spark):
    sums = spark.range(1).select(*[running_totals(F.sequence(F.lit(1), F.lit(n))).alias(str(n)) for n in (1, 256, 257, 1000)]).first()
    assert all(sums[str(n)] == [i * (i + 1) // 2 for i in range(1, n + 1)] for n in (1, 256, 257, 1000))
