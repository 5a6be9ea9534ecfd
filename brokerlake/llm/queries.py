"""The operators applied to the tables of a data folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.llm import bpe, embedding_dedup, infilling, language, packing, personal_data, quality, secret_scan, simhash, substring_dedup, token_files, toxicity, whitening
from brokerlake.llm.common import materialize, new_folder
from brokerlake.sources.exports import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def learnable(key: str = "doc_id"):
    """Whether a document may be learned from; every fifth, by the checksum of its key, is held out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors that link at a cosine of 0.9 or more: number of links, component, and whether the vector stays."""
    found = embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train_on(docs, labels.where(learnable())))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; documents labelled as good are the trusted ones."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"), trusted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_on(docs.where(learnable()))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents packed into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, tokenizer_path(BYTE_VOCABULARY), end_id=2, tokens=1024)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(materialize(checked, "pieces"), packing.Capacity(tokens=1024))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to compressed token files and read back: position, length and checksum of each."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, tokenizer_path(WORD_VOCABULARY), end_id=1)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere: word counts and a checksum."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), window_words=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _places(spans):
    """Spans as text: kind, start and end of each, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain ones by kind, and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    plain = F.filter("secrets", lambda s: ~s.hidden)
    counts = [_count(plain, kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(_places(plain), 256).alias("base_sha256"), _places("secrets").alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of what exact patterns find by kind, and the places of all."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s.certain)
    counts = [_count(certain, kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_places(certain), 256).alias("base_sha256"), _places("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles link at 3 bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to byte-level BPE ids and decoded again, with checksums of both."""
    docs, vocabulary = read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_VOCABULARY)
    encoded = bpe.encode_column(docs, vocabulary)
    decoded = bpe.decode_column(encoded, vocabulary, keep_ids=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents rewritten to prefix, suffix and middle: where they were cut, and checksums of both texts."""
    rewritten = infilling.rearrange(read_table(spark, data_dir, "documents"))
    return rewritten.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restore(), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their eight leading components, scaled to unit variance; null where a deviation exceeds a long."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
