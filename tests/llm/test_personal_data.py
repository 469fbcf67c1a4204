"""Base patterns compared with a plain search, and texts with very many matches.  All personal data is made up for these tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from ledgerloom.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        digit = int(digit) * (place % 2 + 1)
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(8)
    parts = ["zz@example.org", "a.b+c@x-y.co.uk", "@", "10.0.0.255", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567",
             "+1", "word", "\U0001f600", "7", " ", "\n", ".", "-", "é", "00.00.00.00", "+49.30.1234567", "5500000000000004"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(60))) for _ in range(300)] + ["", "1 " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", personal_data._base_spans(F.col("text")).alias("base"))
    for row in rows.collect():
        want = [(m.start(), i, m.end(), kind, m.group()) for i, (kind, pattern) in enumerate(BASE.items())
                for m in re.finditer(pattern, texts[row.doc_id]) if valid(kind, m.group())]
        assert [tuple(s)[:5] for s in row.base] == sorted(want)


def test_very_many_matches_take_seconds(spark):
    text = ", ".join(f"10.0.{i % 250}.7" if i % 3 else f"+49 30 {i:07d}" for i in range(100_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    spans = rows.select(personal_data._base_spans(F.col("text")).alias("base")).select(F.size("base"), F.element_at("base", -1)["stop"]).first()
    assert tuple(spans) == (100_000, len(text)) and time.monotonic() - began < 60


def test_names_far_away_and_rows_that_share_an_id(spark):
    filling = "plain text for filling written today with nothing else in it "
    rows = [(1, f"Zelenka {filling * 40} zz@example.org"), (1, f"Zelenkb {filling}"), (None, f"Zelenkc {filling} 10.0.0.1"), (None, None)]
    rows += [(10 + i, filling) for i in range(400)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.text[:7], [s.kind for s in r.spans]) for r in found.filter("doc_id is null or doc_id = 1").collect())
    assert got == [("", []), ("Zelenka", ["term", "email"]), ("Zelenkb", []), ("Zelenkc", ["term", "ip"])]
