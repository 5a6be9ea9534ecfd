"""Text operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerlake.llm import bpe, language, packing, quality, secret_scan, simhash, substring_dedup, token_files, toxicity
from brokerlake.llm.common import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["la", "men", "tor", "ist", "é", "ung", "the", "ba", "x1", "--", "\x85", "\x1c"]


def made_up_texts() -> list[str | None]:
    """Invented texts: null, empty and blank ones, copies, near copies, shared passages and one very long text."""
    rnd = random.Random(3)

    def words(n):
        return ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n)]

    shared, base = words(60), words(200)
    texts = [None, "", " \n\t ", "one", "Two words", "\n".join(["same line"] * 30), " ".join(words(20_000))]
    texts += [" ".join(base)] * 3 + [" ".join([*base[:-1], w]) for w in words(8)]
    texts += [" ".join(words(n) + shared + words(n)) for n in (0, 1, 20, 90)] + [" ".join(shared[:34]), " ".join(shared[:35])]
    return texts + [" ".join(words(rnd.randint(1, 80))) for _ in range(60)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, places string, n_words string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("limits", [{}, {"bucket_bytes": 2_000}])
def test_repeated_passages(docs, texts, limits):
    words = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, **limits).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        covered = {j for k in range(len(own) - 34) if windows[tuple(own[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for j, w in enumerate(own) if j not in covered)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), len(covered), kept)


def test_difference_covers_meet_every_shift():
    for period, members in substring_dedup.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_simhash_groups(docs, texts):
    prints = [simhash.fingerprint(t or "") for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, find(i)) for i, p in enumerate(prints)}


def test_close_pairs_at_the_largest_distance(spark):
    rnd = random.Random(5)
    start = rnd.getrandbits(64)
    values = {start} | {start ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5))) for _ in range(150)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in pairs.collect()}
    assert found == {frozenset((a, b)) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}


def test_candidate_pairs_are_not_broadcast(spark, tmp_path):
    # A written table, as Spark knows its size: small, though each fingerprint gets dozens of keys.
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.close_pairs(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_groups_of_many_close_fingerprints(spark):
    """A crowd around one value, a chain of values three bits apart and single values, against plain Python."""
    rnd = random.Random(6)
    start = rnd.getrandbits(64)
    values = {start ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for _ in range(600)}
    values |= {((1 << 3 * i) - 1) ^ 0xF0F0F0F0F0F0F0F0 for i in range(22)} | {rnd.getrandbits(64) for _ in range(50)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected, left = {}, set(signed)
    while left:
        first = min(left)
        group, work = {first}, [first]
        while work:
            value = work.pop()
            near = {v for v in left - group if ((v ^ value) % (1 << 64)).bit_count() <= 3}
            group |= near
            work += near
        left -= group
        expected |= {v: first for v in group if len(group) > 1}
    found = simhash.close_groups(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert {r.node: r.component for r in found.collect()} == expected


def test_quality_measures(docs, texts):
    found = {r.doc_id: tuple(r)[1:] for r in quality.text_measures(docs).drop("text_hash").collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_quality_keeps_texts_like_the_trusted_ones(spark):
    rnd = random.Random(1)
    good = [" ".join(rnd.choices(["stone", "river", "wind", "cloud", "tree", "night"], k=80)) for _ in range(40)]
    junk = [" ".join(rnd.choices(["$$$", "||", "buy!!", "CLICK"], k=80)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    verdicts = quality.quality_verdicts(docs, docs.where("doc_id < 20").select("doc_id"), most_repeated=1.0)
    assert {r.doc_id for r in verdicts.where("kept").collect()} == set(range(40))


def test_likelihood_ratio_equals_plain_python(spark):
    """Texts under null and repeated keys too; with so many buckets, no two n-grams share one."""
    rnd = random.Random(6)
    rows = [(i if i % 9 else None, " ".join(rnd.choices("abcdefgh", [1 + i % 5, 2, 3, 4, 5, 6, 7, 8], k=rnd.randint(1, 60)))) for i in range(80)]
    rows += [(5, "a b"), (5, "a b"), (None, "a b"), (7, None), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = {i for i in range(40)}

    def ngrams(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    every, good = Counter(g for _, t in rows for g in ngrams(t)), Counter(g for i, t in rows if i in trusted for g in ngrams(t))
    share = good.total() / every.total()

    def expected(text):
        return round(sum(math.log((good[g] + 0.1 * every[g] * share) / (1.1 * every[g] * share)) for g in ngrams(text)) / len(ngrams(text)), 9)

    found = quality.importance(docs, spark.range(40).toDF("doc_id"), buckets=1 << 30).collect()
    assert {(r.doc_id, round(r.importance, 9)) for r in found} == {(i, expected(t)) for i, t in rows if ngrams(t)}
    verdicts = quality.quality_verdicts(docs, spark.range(40).toDF("doc_id"), least_words=1, most_repeated=1.0).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.kept) for r in verdicts) == sorted(
        (i or -1, len((t or "").split()), bool(ngrams(t)) and expected(t) >= -0.1) for i, t in rows
    )


def test_every_trusted_text_counts(spark):
    # Each trusted text has a word of its own, which is likelier in trusted texts than in all.
    docs = spark.range(42_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    scored = quality.importance(docs, docs.where("doc_id < 21000").select("doc_id"), buckets=1 << 30)
    assert scored.where("doc_id < 21000 AND importance > 0").count() == 21_000


def test_bpe_equals_the_library_and_decodes(docs, texts):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_column(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)
    }
    assert {r.doc_id: r.text for r in bpe.decode_column(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_bpe_on_odd_strings():
    path, rnd = vocabulary("byte_bpe_50k.json"), random.Random(2)
    library, own = Tokenizer.from_file(path), bpe.ByteLevelBPE(path)
    pieces = [*"abst 'rvld\n\t12½²?!　\x85中あ́😀", "'s", "'ll", "'re", "  ", "<|endoftext|>", "a" * 70]
    for _ in range(2_000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(0, 20)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces(docs, texts):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    packed = packing.pack_sequences(packing.token_pieces(docs, path, end_id=2)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 1024 for r in own[1:]) and [r.piece for r in own] == list(range(len(own)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 1024 + 2


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_packing_respects_every_capacity(score):
    lengths = np.random.default_rng(0).integers(1, 101, 500)
    capacity = packing.Capacity(tokens=100, pieces=3, attention=10_000, weights=(1, 1, 1), score=score)
    sequence, offset = packing.pack(lengths, capacity)
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence, lengths**2).max() <= 10_000


def test_token_files_round_trip(spark, docs, texts):
    path, folder = vocabulary("word_bpe_49k.json"), new_folder(spark, "token-files-test")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, folder, path, end_id=1)
    found, before = sorted(token_files.read_token_files(spark, folder).collect()), 0
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for r in found:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (before, len(ids), ids)
        before += len(ids)


def test_token_files_with_missing_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_DOCUMENTS", 3)
    path, folder = vocabulary("word_bpe_49k.json"), new_folder(spark, "token-files-test")
    rows = [(None, "no key"), (5, "five"), (5, "five again"), (None, None), *[(i, "word " * i) for i in range(10, 40)]]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path, end_id=1)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 5, 5, *range(10, 40)]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    chosen = token_files.read_token_files(spark, folder, only=[5, 17, 99]).collect()
    assert sorted(chosen, key=lambda r: r.start) == [r for r in found if r.doc_id in (5, 17)]
    assert token_files.read_token_files(spark, folder, only=[]).count() == 0


def test_secrets_in_nested_encodings():
    # All credentials here are made up for the test.
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(zlib.compress(secret.encode())).decode()
    nested = base64.b64encode(f"see {packed} there".encode()).decode()
    escaped = "".join(f"%{b:02x}" for b in secret.encode())
    unicode_escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    for hidden in (packed, nested, escaped, unicode_escaped):
        assert secret_scan.scan(f"é so {hidden} end") == [("assign", 5, 5 + len(hidden), True)]
    assert secret_scan.scan("password%3Dhunter2hunter2") == [("assign", 0, 25, True)]
    plain = f"API-KEY x {secret} AKIAABCDEFGHIJKL {'0a' * 16} token: short"
    assert [s[0] for s in secret_scan.scan(plain)] == ["assign", "access", "hex"]
    assert secret_scan.redact(plain) == "API-KEY x [assign] [access] [hex] token: short"
    assert secret_scan.scan("password: secret: abcdefghijk") == []


def test_secrets_escaped_many_times_take_time_in_proportion():
    """Made-up secrets: escapes of escapes, a short one in base64, and a long text with few escapes."""
    for escape, again, last in (("%", "25", "74"), ("\\", "x5c", "x74"), ("\\", "u005C", "u0074"), ("&", "#38;", "#116;")):
        for depth in (0, 1, 2, 7, 50_000):
            text = f"é {escape}{again * depth}{last}oken=abcdefgh12"
            started = time.monotonic()
            assert ("assign", 2, len(text), True) in secret_scan.scan(text), text[:50]
            assert time.monotonic() - started < 5
    assert [s[:2] for s in secret_scan.scan("%25C3%25A9 %2574oken=abcdefgh12")] == [("assign", 11)]
    short = base64.b64encode(b"token=abcdefgh").decode()
    assert [s[:2] for s in secret_scan.scan(f"a {short} b")] == [("assign", 2)]
    long = "word%20word " * 200_000 + "%70assword=hunter2hunter2"
    assert [s[1:3] for s in secret_scan.scan(long)] == [(2_400_000, len(long))]


def test_repeated_encoded_secrets_are_all_found():
    # The credential is made up for the test.
    secret = b"password=hunter2hunter2"
    encoded, escaped = base64.b64encode(secret).decode(), "".join(f"%{b:02x}" for b in secret)
    assert secret_scan.redact(f"{encoded} and {encoded} or {escaped}, {escaped}") == "[assign] and [assign] or [assign], [assign]"


@pytest.mark.parametrize("text", ['"password": "\\u0068unter2hunter2"', "token = %68unter2hunter2", "pass%77ord : hunter2hunter2"])
def test_partly_escaped_secrets(text):
    # The credentials are made up for the test.
    assert secret_scan.redact(f"so {text}").strip('"') in ("so [assign]", 'so "[assign]')


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n"])
def test_secrets_in_wrapped_base64(line_break):
    # The credential is made up for the test.
    rnd = random.Random(8)
    content = " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(500)) + " password=hunter2hunter2"
    for data in (zlib.compress(content.encode()), content.encode()):
        wrapped = base64.encodebytes(data).decode().strip().replace("\n", line_break)
        assert secret_scan.redact(f"see{line_break}{wrapped}, end") == f"see{line_break}[assign], end"


def test_secrets_in_unprintable_layers():
    # The credentials are made up for the test.
    secret = "password=hunter2hunter2"
    for data in (b"\xef\xbb\xbf" + secret.encode(), secret.encode("utf-16"), b"\x1b[0m" + secret.encode(), secret.encode() + b" \xff"):
        assert secret_scan.redact(f"so {base64.b64encode(data).decode()} end") == "so [assign] end"


@pytest.mark.parametrize("module", [gzip, bz2])
def test_secrets_far_into_compressed_layers(module):
    # The credential is made up for the test.
    secret = b" password=hunter2hunter2"
    for data in (module.compress(b"one") + module.compress(secret), module.compress("né ".encode() * (5 << 20) + secret)):
        assert secret_scan.redact(f"so {base64.b64encode(data).decode()} end") == "so [assign] end"


def test_secrets_across_pieces():
    # The credentials are made up for the test.
    for text, kinds in (("so password  =  'hunter2hunter2 ", {0}), ("password: secret: abcdefghijk", set())):
        assert all(secret_scan._plain_kinds([text[:i], text[i:]]) == kinds for i in range(len(text)))


def test_secret_columns(docs, texts):
    assert secret_scan.find_secrets(docs).count() == len(texts)
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()} == dict(enumerate(texts))


def test_language_on_held_out_texts(spark):
    rnd = random.Random(4)
    vocabularies = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["zwölf", "größe", "über"], "cc": ["kxq", "qqk", "xkx"]}
    rows = [(i, " ".join(rnd.choices(vocabularies[x], k=rnd.randint(5, 90))), x) for i, x in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(docs.where("doc_id < 120"))
    found = language.identify(docs.where("doc_id >= 120"), model)
    assert found.where("lang_pred = lang").count() >= 58
    assert model.predict([None, "", "12 !?", "über größe " * 20_000]) [:3] == [("und", 0.0)] * 3


def test_a_rare_language_is_learned(spark):
    rows = [(i, f"{'kxq' if i in (2584, 3925) else 'lorem' if i % 3 else 'größe'} {i}", "cc" if i in (2584, 3925) else "aa" if i % 3 else "bb") for i in range(9_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train_on(docs).languages == ["aa", "bb", "cc"]


def test_toxicity_on_held_out_texts():
    rnd = random.Random(6)
    # "grumbax" stands in for an insult.
    texts = [[f"w{rnd.randint(0, 300)}" .translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(60)] for _ in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    for words, bad in zip(texts, toxic):
        if bad:
            words[rnd.randrange(60)] = rnd.choice(["grumbax", "Grumbaxes!", "GRUMBAX"])
    texts = [" ".join(w) for w in texts]
    model = toxicity.train(texts[:300], [int(t) for t in toxic[:300]], ["aa"] * 300)
    scores = model.scores(pa.array([*texts[300:], "", None]))
    assert ((scores[:100] >= 0.5) == np.array(toxic[300:])).mean() >= 0.97
    assert (scores >= 0).all() and (scores <= 1).all() and (scores[100:] < 0.5).all()


def test_empty_tables(spark, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    spoken = no_docs.withColumn("lang", F.lit("aa"))
    folder = new_folder(spark, "token-files-test")
    token_files.write_token_files(no_docs, folder, vocabulary("word_bpe_49k.json"), end_id=1)
    for result in (
        substring_dedup.remove_repeats(no_docs), simhash.near_duplicates(no_docs), packing.pack_sequences(packing.token_pieces(no_docs, path, 2)),
        quality.quality_verdicts(no_docs, no_docs), bpe.encode_column(no_docs, path), token_files.read_token_files(spark, folder),
        secret_scan.find_secrets(no_docs), language.identify(spoken, language.train_on(spoken)),
        toxicity.score_toxicity(no_docs, toxicity.train_on(spoken, labels)),
    ):
        assert result.count() == 0


