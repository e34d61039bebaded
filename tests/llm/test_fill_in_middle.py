"""Rearranged texts against plain string slices."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fill_in_middle as fim

# Made-up texts with characters of one to four bytes.
_rng = random.Random(5)
TEXTS = [None, "", " ", "a", "é", "\U0001F600\U0001F601", "x<P>y", "<<S", "ends in <", "\n\n", "M>",
         *["".join(_rng.choice("ab é\n漢\U0001F600<>PS ") for _ in range(_rng.randint(1, 60))) for _ in range(150)],
         "".join(_rng.choice("ab é\n漢\U0001F600") for _ in range(70_000)), "z" * 3_000_000]
PATTERNS = {"characters": r"(?s).", "words": r"^\s+|\S+\s*", "lines": r"[^\n]*\n|[^\n]+"}


def expected(doc: int, text: str, units: str) -> tuple:
    pieces = re.findall(PATTERNS[units], text)
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(pieces)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(pieces[:a]), "".join(pieces[a:b]), "".join(pieces[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("units", sorted(PATTERNS))
def test_rearranged_texts_equal_slices_and_can_be_restored(spark, units):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, output string")
    got = fim.fill_in_middle(docs, units).withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(TEXTS) + 20 and len({r["form"] for r in got}) == 3
    for r in got:
        text = TEXTS[r["doc_id"]] or ""
        assert tuple(r)[1:6] == expected(r["doc_id"], text, units)
        assert r["restored"] == text


def test_no_documents_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "abc")], "doc_id long, text string")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    assert fim.fill_in_middle(docs).count() == 1
