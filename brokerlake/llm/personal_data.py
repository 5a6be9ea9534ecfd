"""Personal data in texts: email and IP addresses, payment cards and phone numbers, by weak supervision.

Exact patterns find what is certain (``certain`` spans). Looser patterns propose
more: obfuscated email addresses, IPv6 addresses, phone numbers without a country
code, card numbers with a wrong digit. No one has labelled these, so several
labelers vote on every span: its written form, a checksum or value range, lists
of known prefixes and endings, the words before it, and the characters around it.
Expectation-maximisation over how often each combination of votes occurs in the
whole corpus estimates how reliable each labeler is, and from that how likely
each combination means personal data. These probabilities train a classifier
that sees only the shape of a span and its surroundings. It decides which of the
proposed spans are kept; certain spans always stay.

Places count code points, ends are exclusive. Every pattern runs in time
proportional to the text.
"""

from __future__ import annotations

import ipaddress
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import map_batches, materialize

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
INTERNATIONAL_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

AT, DOT = r"\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?", r"\x20?(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20?"
HIDDEN_EMAIL = re.compile(rf"\b[a-z0-9._-]{{1,64}}{AT}[a-z0-9-]{{1,63}}(?:{DOT}[a-z0-9-]{{1,63}}){{1,8}}", re.IGNORECASE)
HAS_HIDDEN_DOT = re.compile(r"[(\[\x20]dot[)\]\x20]", re.IGNORECASE)
IPV6 = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,7}")
LOCAL_PHONE = re.compile(r"[(0-9][0-9]{1,4}[)]?[\x20./-]{1,2}[0-9]{2,5}(?:[\x20./-][0-9]{2,5}){1,4}")

# Words that announce personal data in English, French, German and Spanish, and words that announce other numbers.
ANNOUNCING = {
    "email": "email mail contact write courriel contacter kontakt schreiben correo contacto",
    "ip": "ip address host client login adresse anmeldung dirección cliente",
    "card": "card visa mastercard amex credit debit carte crédit karte kreditkarte tarjeta crédito",
    "phone": "phone tel telephone mobile cell call fax whatsapp téléphone appeler telefon handy anrufen teléfono móvil llamar",
}
ANNOUNCING = {kind: frozenset(words.split()) for kind, words in ANNOUNCING.items()}
OTHER_NUMBERS = frozenset(
    "version release section chapter isbn issn doi order invoice license licence article page build serial commande facture "
    "licence bestellung rechnung lizenz seite pedido factura licencia página token hash".split()
)
# First digits of the large card networks.
CARD_PREFIXES = tuple("4 34 35 36 37 38 51 52 53 54 55 60 62 64 65".split())
COMMON_ENDINGS = frozenset("com org net edu gov io info eu uk us ca au de fr es it pt br mx ar co nl be ch at pl se no dk fi in jp cn example".split())

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 12
LABELERS = ("form", "value", "list", "context", "surroundings")
YES, NO, ABSTAIN = "+", "-", "0"
SPAN = "struct<kind:tinyint,start:bigint,end:bigint,certain:boolean,votes:string,features:array<int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost email addresses, found from each '@' outwards."""
    low, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        if domain:
            while start > low and text[start - 1] in LOCAL_PART:
                start -= 1
        low = at + 1
        if start < at:
            yield start, domain.end()
            low = domain.end()
        at = text.find("@", low)


def _ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots, each at most 255; longer chains are read four by four."""
    for chain in NUMBER_CHAIN.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of everything the exact patterns find, kind by kind."""
    found = [(0, *span) for span in _emails(text)] + [(1, *span) for span in _ip_addresses(text)]
    for match in SPACED_DIGITS.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match.group())) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in INTERNATIONAL_PHONE.finditer(text):
        if 10 <= len(_digits(match.group())) <= 15:
            found.append((3, *match.span()))
    return found


def proposed_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What looser patterns find outside the certain spans, and outside each other."""
    taken: list[tuple[int, int]] = []  # apart from each other, in order
    for _, start, end in sorted(certain, key=lambda span: span[1:]):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    loose = [(0, m) for m in HIDDEN_EMAIL.finditer(text)] if HAS_HIDDEN_DOT.search(text) else []
    loose += [(1, m) for m in IPV6.finditer(text)] if ":" in text else []
    loose += [(2, m) for m in SPACED_DIGITS.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(_digits(m.group())) <= 19]
    loose += [(3, m) for m in LOCAL_PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 12]
    found = []
    for kind, match in loose:
        start, end = match.span()
        place = bisect_left(taken, (start, end))
        if (place == len(taken) or taken[place][0] >= end) and (place == 0 or taken[place - 1][1] <= start):
            taken.insert(place, (start, end))
            found.append((kind, start, end))
    return found


def _vote(yes: bool, no: bool) -> str:
    return YES if yes else NO if no else ABSTAIN


def _votes(kind: int, value: str, words: list[str], around: str, certain: bool) -> str:
    """One character for each of ``LABELERS``."""
    digits = _digits(value)
    if kind == 0:
        ending = value.rsplit(".", 1)[-1].rsplit(" ", 1)[-1].strip(")] ").lower()
        form, known = _vote("@" in value, " at " in value.lower()), _vote(ending in COMMON_ENDINGS, not ending.isalpha())
        valid = _vote(ending.isalpha() and 2 <= len(ending) <= 10, len(ending) < 2)
    elif kind == 1:
        try:
            address = ipaddress.ip_address(value)
            valid, known = YES, _vote(address.is_global, address.is_loopback or address.is_unspecified)
        except ValueError:
            valid, known = NO, ABSTAIN
        form = _vote(certain, len(digits) < 6)
    elif kind == 2:
        form = _vote(len(digits) in (15, 16), len(set(digits)) < 4)
        valid, known = _vote(passes_luhn(digits), True), _vote(digits.startswith(CARD_PREFIXES), digits.startswith("0"))
    else:
        form = _vote(certain or "(" in value, value.count(".") > 1 or "/" in value)
        valid, known = _vote(9 <= len(digits) <= 13, len(digits) < 9), _vote(certain and digits[0] != "0", len(set(digits)) < 3)
    context = _vote(not ANNOUNCING[KINDS[kind]].isdisjoint(words), not OTHER_NUMBERS.isdisjoint(words))
    glued = any(c.isalnum() or c in "_=/\\" for c in around)
    return form + valid + known + context + _vote(not glued, glued)


def _features(kind: int, value: str, words: list[str], around: str) -> list[int]:
    """Hashed properties of a span's shape and surroundings, without the votes."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", value[:64]))
    names = [f"shape {shape}", f"form {re.sub('9+', '9', shape)}", f"length {min(len(value), 64)}", f"around {around}", "any"]
    names += [f"word {word}" for word in words]
    return sorted({zlib.crc32(f"{KINDS[kind]} {name}".encode()) % FEATURES for name in names})


def spans_of(text: str) -> list[dict]:
    """Every certain and proposed span of a text with its votes and features."""
    if not text or not ("@" in text or any(d in text for d in "0123456789") or HAS_HIDDEN_DOT.search(text)):
        return []
    certain = certain_spans(text)
    out = []
    for is_certain, (kind, start, end) in [(True, s) for s in certain] + [(False, s) for s in proposed_spans(text, certain)]:
        value, around = text[start : min(end, start + 200)], text[max(start - 1, 0) : start] + text[end : end + 1]
        words = WORD.findall(text[max(start - 40, 0) : start].lower())[-3:]
        votes = _votes(kind, value, words, around, is_certain)
        out.append({"kind": kind, "start": start, "end": end, "certain": is_certain, "votes": votes,
                    "features": _features(kind, value, words, around)})
    return out


@dataclass(frozen=True)
class SpanModel:
    """What the labelers' agreement taught: reliabilities by kind and labeler, and the classifier's weights."""

    reliability: dict[str, dict[str, float]]  # how often a labeler's yes or no is right
    likelihood: dict[tuple[int, str], float]  # that a combination of votes means personal data
    weights: np.ndarray

    def score(self, features: list[int]) -> float:
        return float(1 / (1 + np.exp(-self.weights[features].sum())))


def estimate_reliability(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over combinations of votes and how often each occurs.

    Returns the probability that each combination means yes, and the chance of
    each vote (axis 2: yes, no, abstain) of each labeler (axis 1) where the truth
    is no or yes (axis 0). Labelers start out right four times in five; as much
    weight as ten spans stays with that, so few spans teach little.
    """
    votes = np.array([[(YES, NO, ABSTAIN).index(v) for v in pattern] for pattern in patterns])
    belief = np.array([[0.2, 0.8, 1.0], [0.8, 0.2, 1.0]])[:, None, :] * np.ones((2, votes.shape[1], 1)) / 2
    chance, prior = belief, np.array([0.5, 0.5])
    for _ in range(rounds):
        joint = np.log(prior)[:, None] + np.log(chance[:, np.arange(votes.shape[1]), votes]).sum(axis=2)
        yes = 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -500, 500)))
        weight = np.stack([(1 - yes) * counts, yes * counts])
        cast = np.stack([np.stack([(w[:, None] * (votes == v)).sum(axis=0) for v in range(3)], axis=1) for w in weight])
        chance = cast + 10 * belief
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
    return yes, chance


def train_classifier(features: list[list[int]], targets: np.ndarray, passes: int = 200, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on hashed features towards probabilities, by full gradient steps scaled to each feature."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate([np.asarray(f, np.int64) for f in features]) if features else np.empty(0, np.int64)
    weights, scale = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    for _ in range(passes if features else 0):
        scores = 1 / (1 + np.exp(-np.bincount(row, weights[column], len(features))))
        slope = np.bincount(column, (scores - targets)[row], FEATURES) / len(features) + decay * weights
        scale += slope * slope
        weights -= rate * slope / np.sqrt(scale)
    return weights


def learn(found: DataFrame, sample_spans: int = 20_000) -> SpanModel:
    """Learn from the spans of all texts (column ``found`` as ``find_candidates`` gives it).

    Votes are counted over every span. The classifier is trained on at most
    ``sample_spans`` of them, chosen by checksum.
    """
    spans = found.select(F.explode("found").alias("s")).select("s.*")
    counted = spans.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()  # at most 3^5 for each kind
    likelihood, reliability = {}, {}
    for number, kind in enumerate(KINDS):
        rows = [r for r in counted if r.kind == number]
        if rows:
            yes, chance = estimate_reliability([r.votes for r in rows], np.array([r["count"] for r in rows], float))
            likelihood |= {(number, r.votes): float(p) for r, p in zip(rows, yes)}
            right = (chance[1, :, 0] + chance[0, :, 1]) / chance[:, :, :2].sum(axis=(0, 2))
            reliability[kind] = dict(zip(LABELERS, right.round(3).tolist()))
    order = F.xxhash64("start", "features")
    sample = spans.select("kind", "votes", "features", order.alias("o")).orderBy("o", "kind", "votes").limit(sample_spans).collect()
    targets = np.array([likelihood[r.kind, r.votes] for r in sample])
    return SpanModel(reliability, likelihood, train_classifier([r.features for r in sample], targets))


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and all certain and proposed spans of each text, with votes and features, as ``found``."""
    found_type = pa.list_(pa.struct([
        ("kind", pa.int8()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_()), ("votes", pa.string()),
        ("features", pa.list_(pa.int32())),
    ]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [spans_of(value.as_py() or "") for value in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, found_type)], ["key", "found"])

    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), scan, f"key {_type_of(docs, key)}, found array<{SPAN}>")


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_score: float = 0.5, sample_spans: int = 20_000
) -> DataFrame:
    """``key`` and ``spans`` of each text: kind, start, end, and whether an exact pattern found it.

    Spans are ordered by start, then kind. A null text has none. Rows keep their
    own result, also where keys are repeated or null; other columns are not read.
    """
    found = materialize(find_candidates(docs, key, text), "personal-data")
    model = learn(found, sample_spans)
    kept_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))

    def decide(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for spans in batch.column(1).to_pylist():
            kept = [s for s in spans if s["certain"] or model.score(s["features"]) >= least_score]
            kept.sort(key=lambda s: (s["start"], s["kind"], s["end"]))
            rows.append([{"kind": KINDS[s["kind"]], "start": s["start"], "end": s["end"], "certain": s["certain"]} for s in kept])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kept_type)], ["key", "spans"])

    span = "struct<kind:string,start:bigint,end:bigint,certain:boolean>"
    decided = map_batches(found, decide, f"key {_type_of(docs, key)}, spans array<{span}>")
    return decided.withColumnRenamed("key", key)
