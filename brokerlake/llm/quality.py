"""Quality rules for texts, in DataFrame and SQL functions only.

``text_measures`` gives plain counts of words, symbols and repetition.
``importance`` tells how much likelier a text's word n-grams are under a
trusted part of the corpus than under the whole of it: both are multinomials
over hashed n-grams, and the log-likelihood ratio is divided by the number of
n-grams, so long and short texts compare. ``quality_verdicts`` applies fixed
thresholds to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.common import WORD_PATTERN, materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

# Windows of three words with their place. After sorting, repeated windows are neighbours, and each covers up to the
# start of the next one.
PLACED = """CASE WHEN n_words < 3 THEN array() ELSE transform(sequence(0, n_words - 3),
    i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place)) END"""
REPEATED = """filter(placed, (x, i) -> (i > 0 AND x.hash = placed[greatest(i - 1, 0)].hash)
    OR (i < n_words - 3 AND x.hash = placed[least(i + 1, n_words - 3)].hash))"""
STARTS = "sort_array(repeated.place)"
COVERED = """aggregate(transform(starts, (x, i) ->
    CASE WHEN i + 1 < size(starts) THEN least(3L, CAST(starts[least(i + 1, size(starts) - 1)] - x AS BIGINT)) ELSE 3L END),
    0L, (total, x) -> total + x)"""


def split_words(text):
    """The words of a text column as an array; null for a null text."""
    return F.array_remove(F.split(text, SPACES), "")


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts for every whole text (null: all zero), as longs.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    such as ``#`` and ``|``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words inside three-word windows that the
    text holds more than once. ``text_hash`` tells texts under one key apart.
    """
    lines = F.filter(F.split("content", "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = (
        docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("content"))
        .select(key, "content", split_words(F.col("content")).alias("words"), lines.alias("lines"))
        .select(
            key, F.xxhash64("content").alias("text_hash"), "words", F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            (F.length("content") - F.length(F.regexp_replace("content", SYMBOLS, ""))).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        )
        .withColumn("placed", F.sort_array(F.expr(PLACED)))
        .withColumn("repeated", F.expr(REPEATED))
        .withColumn("starts", F.expr(STARTS))
        .withColumn("n_repeat_words", F.expr(COVERED))
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    # Written, because a filter on the counts would otherwise repeat their nested expressions many times over.
    return materialize(measured.select(key, "text_hash", *(F.col(n).cast("long").alias(n) for n in names)), "text-measures")


def _ngram_buckets(docs: DataFrame, text: str, buckets: int, *columns: str) -> DataFrame:
    """One row for each word and each pair of neighbouring words, as a hash ``bucket``."""
    hashes = F.transform(split_words(F.col(text)), lambda word: F.xxhash64(word))
    pairs = F.expr("zip_with(hashes, slice(hashes, 2, greatest(size(hashes) - 1, 0)), (a, b) -> a ^ shiftleft(b, 1))")
    ngrams = docs.select(*columns, hashes.alias("hashes")).select(*columns, F.explode(F.concat("hashes", pairs)).alias("ngram"))
    return ngrams.where("ngram is not null").select(*columns, F.pmod("ngram", F.lit(buckets)).cast("int").alias("bucket"))


def _rows_of_keys(docs: DataFrame, keys: DataFrame, key: str, bits: int = 1 << 25) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``keys``, which holds each once; most others are told apart before any shuffle.

    Each key sets one of ``bits`` bits, a table of 4 MB whatever the number of
    keys. Only rows whose bit is set are shuffled for the exact join.
    """
    number = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    part, place = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    bitmaps = keys.select(part.alias("_part"), place.alias("_place")).groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    possible = docs.join(F.broadcast(bitmaps), part == F.col("_part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    # Not a semi-join, which Spark would move before the other join.
    return possible.select(docs.columns).join(keys.hint("merge"), key)


def importance(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = 1 << 16
) -> DataFrame:
    """``key``, ``text_hash`` and ``importance``, the mean log-likelihood ratio of each text's n-grams; no row without words.

    ``trusted`` holds keys of trusted texts. The counts cover all of them, and
    all of ``docs``.
    """
    texts = docs.select(key, text)
    everything = _ngram_buckets(texts, text, buckets).groupBy("bucket").agg(F.count("*").alias("all"))
    trusted_texts = _rows_of_keys(texts, trusted.select(key).where(F.col(key).isNotNull()).distinct(), key)
    target = _ngram_buckets(trusted_texts, text, buckets).groupBy("bucket").agg(F.count("*").alias("target"))
    counts = materialize(everything.join(target, "bucket", "left").fillna(0, "target"), "ngram-counts")
    all_ngrams, trusted_ngrams = (float(total or 1) for total in counts.agg(F.sum("all"), F.sum("target")).first())
    # A tenth of the target's mass follows the corpus, so n-grams that no trusted text has keep a small share.
    expected = F.col("all") * (trusted_ngrams / all_ngrams)
    ratio = F.log((F.col("target") + 0.1 * expected) / (1.1 * expected))
    weights = F.broadcast(counts.select("bucket", ratio.alias("weight")))  # one row for each bucket
    hashed = docs.select(key, F.xxhash64(text).alias("text_hash"), text)
    scored = _ngram_buckets(hashed, text, buckets, key, "text_hash").join(weights, "bucket")
    return scored.groupBy(key, "text_hash").agg(F.avg("weight").alias("importance"))


def quality_verdicts(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50,
    most_repeated: float = 0.5, least_importance: float = -0.1,
) -> DataFrame:
    """The measures of every text, its ``importance`` (null without words), ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``least_words`` words or
    repeats more than ``most_repeated`` of them; others are kept if their
    importance reaches ``least_importance``. Rows whose key is null or repeated
    are judged by their own text.
    """
    measured = text_measures(docs, key, text)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    found = importance(docs, trusted, key, text).withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key")) & (measured["text_hash"] == found["text_hash"])
    scored = measured.join(found, same, "left").drop("_key", "text_hash")
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.coalesce("importance", F.lit(0.0)) >= least_importance)
    )
