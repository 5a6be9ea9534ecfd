"""From raw documents to packed training sequences.

``run(spark, data_dir)`` takes the documents of a data folder through the
stages in order: drop texts in no known language, keep one document of each
group of near-duplicates, cut passages that several documents share, redact
secrets, and pack what is left into sequences. Every stage but the last takes
and returns the columns of the documents table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.llm import language, queries, secret_scan, simhash, substring_dedup
from brokerlake.llm.common import materialize
from brokerlake.sources.exports import read_table

LEAST_LANGUAGE_SCORE = 0.3
# Columns that the stages read; the others only pass through, whatever their names.
USED = ("doc_id", "text", "lang", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage during which all unused columns have names that no operator gives to its own."""

    @functools.wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        apart = {name: f"_passed_{i}" for i, name in enumerate(docs.columns) if name not in USED}
        done = stage(spark, docs.withColumnsRenamed(apart), data_dir)
        return done.withColumnsRenamed({given: name for name, given in apart.items()})

    return run_apart


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; others, empty and letterless ones go."""
    found = language.identify(docs, language.train_on(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``: the id, or a number where ids are null or repeated.

    Such numbers only stay the same once they are written, and the texts with
    them; ids that are unique save that copy.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.select(F.col("doc_id").alias("row_key"), "*")
    return materialize(docs.select(F.monotonically_increasing_id().alias("row_key"), "*"), "keyed")


@keeps_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by themselves, so repeated rows are near-duplicates too, and rows without an id stay in.
    """
    keyed = _with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "row_key")
    groups = simhash.near_duplicates(keyed.select(order.alias("row"), "text"), shingle_words=3, max_distance=3, key="row")
    first = groups.where("row = component_id").select("row.row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


@keeps_columns
def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere; those with nothing left go."""
    cut = substring_dedup.remove_repeats(_with_row_keys(docs), window_words=35, key="row_key").where("n_removed = 0 OR n_removed < n_words")
    changed = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return _with_length(changed).select(docs.columns)


@keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with passwords, keys and tokens replaced by what they are."""
    return _with_length(secret_scan.redact_secrets(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return queries.pack_documents(docs)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage reads what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
