"""Infilling examples against plain Python, on made-up texts with odd white space, markers and code points."""

from __future__ import annotations

import hashlib
import random
import re

from brokerlake.llm import infilling, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        form, output, lengths = "plain", text, (None, None)
    elif h[3] % 100 < 80:
        form, output, lengths = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
    else:
        form, output, lengths = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
    checksum = hashlib.sha256(text.encode()).hexdigest()
    return (len(units), form, *lengths, hashlib.sha256(output.encode()).hexdigest(), checksum)


def test_examples_equal_plain_python(spark, tmp_path):
    rng = random.Random(3)
    parts = ["a", "wörd", "𝒳😀", " ", "  ", "\n", "\t\r\n", " ", " x", "$1", "\\2", "<", "P>", "<S", ">", "<<", "\x0b\x0c", "\x1f"]
    texts = [None, "", " ", "\n\n  ", "x", " x ", "has <P> in it", "<M>", "$0 \\1 $3", "a" * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(600)]
    texts += ["word " * 200_000, " " * 300_000 + "end" + " " * 300_000, "\n" * 100_000]
    rows = [(i * 7, text) for i, text in enumerate(texts)] + [(7, texts[5]), (7, texts[5])]
    rows += [(1_000_000 + i, "word " * 50_000 + "end") for i in range(8)]  # long texts in every form
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.infilling_examples(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    expected = {(doc_id, *_expected(doc_id, text)) for doc_id, text in rows}
    assert {tuple(r) for r in got} == expected
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_share_of_rewritten_texts_and_unusual_tables(spark):
    frame = spark.createDataFrame([(None, "a b c", "x", 1), (None, "a b c", "y", 2)], "doc_id long, text string, output string, units int")
    all_changed = infilling.rearrange(frame, percent=100, suffix_first_percent=0).select("*", infilling.restore().alias("back")).collect()
    assert [(r.form, r.back) for r in all_changed] == [("psm", "a b c")] * 2
    assert {r.form for r in infilling.rearrange(frame, percent=0).collect()} == {"plain"}
    assert infilling.rearrange(frame.limit(0)).count() == 0
