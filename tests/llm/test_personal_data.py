"""Personal data: exact spans against the plain patterns, and learned ones on made-up texts. All persons and numbers are invented."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from brokerlake.llm import personal_data, queries

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def _is_real(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in p.finditer(text or "") if _is_real(kind, m.group())]
    found.sort()
    kinds = list(PLAIN)
    joined = ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in found)
    return (*[sum(k == i for _, k, _ in found) for i in range(4)], hashlib.sha256(joined.encode()).hexdigest()), set(joined.split(",")) - {""}


def test_exact_spans_equal_the_plain_patterns(spark, tmp_path):
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "_", "é", "😀", " ", "\n", "1", "22", "255", "256", "007", "+", "+1", "(", ")", "4111111111111111",
             "4111 1111 1111 1111", "10.0.0.1", "+44 20 7946 0958", "me@mail.example", " dot ", "(at)", ":", "::1", "2001:db8::7"]
    texts = [None, "", "@", "@@", "a@b", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "+1", "4111-1111-1111-1111", "٣٤٥", "0" * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "@@"), (None, "x@y.example")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_key = {r.doc_id: r for r in got}
    for key, text in rows:
        expected, spans = _expected(text)
        r = by_key[key]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == expected, text
        assert spans <= set(r.spans.split(",")), text


def test_learns_to_tell_proposed_spans_apart(spark):
    """Made-up texts: obfuscated addresses and announced phone numbers are personal, version and order numbers are not."""
    rng = random.Random(1)
    rows, personal, other = [], {}, {}
    for i in range(1500):
        n = [str(rng.randrange(200, 999)) for _ in range(6)]
        kind = i % 5
        if kind == 0:
            value = f"user{n[0]} (at) mail{i} (dot) com"
            text, target = f"please contact {value} soon", personal
        elif kind == 1:
            value = f"({n[0]}) {n[1]}-{n[2]}{n[3][0]}"
            text, target = f"my phone {value} is on", personal
        elif kind == 2:
            value = f"{n[0]}/{n[1]}/{n[2]}/{n[3]}"
            text, target = f"see order {value}x of today", other
        else:
            text, value, target = f"write to user{i}@mail.example or call +1 (202) 555-01{i % 90 + 10}", "", {}
        rows.append((i, text))
        target[i] = (text.find(value), text.find(value) + len(value))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: {(s.start, s.end) for s in r.spans} for r in found}
    assert sum(place in spans[i] for i, place in personal.items()) >= 0.95 * len(personal)
    assert sum(bool(spans[i]) for i in other) <= 0.05 * len(other)


def test_reliable_labelers_are_found():
    """Votes drawn with known reliabilities: the estimate ranks the labelers and recovers the truth."""
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.95, 0.9, 0.85, 0.6, 0.55])
    votes = np.where(rng.random((20_000, 5)) < right, truth[:, None], ~truth[:, None])
    patterns, counts = np.unique(["".join("+" if v else "-" for v in row) for row in votes], return_counts=True)
    yes, chance = personal_data.estimate_reliability(list(patterns), counts.astype(float))
    assert np.abs(chance[1, :, 0] - right).max() < 0.05
    believed = dict(zip(patterns, yes > 0.5))
    agreed = [believed["".join("+" if v else "-" for v in row)] == t for row, t in zip(votes[:3000], truth)]
    assert np.mean(agreed) > 0.95


def test_long_texts_take_time_in_proportion():
    started = time.monotonic()
    for part in ("a", "1", "@", "+1", "1.", " ", "a@", "12 ", "a.b@", "1:", " dot ", "(1"):
        personal_data.spans_of(part * (600_000 // len(part)))
    assert time.monotonic() - started < 60


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id string, text string, spans int")).count() == 0
