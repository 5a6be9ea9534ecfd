"""Records held in fetched JSON pages.

A page body is parsed once into Spark's VARIANT type; its shape decides where
the records are:

* an object with a ``data`` list gives the list's elements;
* a bare list gives its elements;
* any other object is one record;
* anything else (HTML, empty text, ``null``) gives none.

A record that has a ``data`` member is replaced by it: an object as it is
(kind ``object``), or text read as JSON or as a Python literal (kind
``text``); text that reads as neither drops the record. Other records stay
as they are (kind ``plain``). Everything runs inside the scan stage: pages
are independent, so no shuffle is needed to unwrap them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.pyliteral import python_literal_to_json


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def page_record_list(body: Column) -> Column:
    """The records of one page body as ``array<variant>`` (empty when it holds none)."""
    page = F.try_parse_json(body)
    listed = F.try_variant_get(page, "$.data", "array<variant>")
    bare = F.try_variant_get(page, "$", "array<variant>")
    return (
        F.when(listed.isNotNull(), listed)
        .when(bare.isNotNull(), bare)
        .when(_is_object(page), F.array(page))
        .otherwise(F.array().cast("array<variant>"))
    )


def unwrap_record(record: Column) -> tuple[Column, Column]:
    """(record, kind) after replacing a record by its ``data`` member; a null record is dropped."""
    data = F.try_variant_get(record, "$.data", "variant")
    data_is_object = F.try_variant_get(record, "$.data", "map<string,variant>").isNotNull()
    text = F.try_variant_get(record, "$.data", "string")
    parsed_text = F.coalesce(F.try_parse_json(text), F.try_parse_json(python_literal_to_json(text)))
    text_ok = ~data_is_object & _is_object(parsed_text)
    plain = ~_has_member(record, "data")
    unwrapped = F.when(data_is_object, data).when(text_ok, parsed_text)
    kind = F.when(data_is_object, F.lit("object")).when(text_ok, F.lit("text"))
    return (
        F.when(plain, record).otherwise(unwrapped),
        F.when(plain, F.lit("plain")).otherwise(kind),
    )


def _has_member(v: Column, name: str) -> Column:
    """True when an object variant has a member ``name`` (even one holding null)."""
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))


def page_records(pages: DataFrame, source: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept record: page_id, record_no (0-based), month_year, kind and the record.

    ``pages`` holds ``page_id``, ``body`` and, for the ROI report, the
    requested ``month_year``; the page's month wins over any month inside a
    record. ``carry`` names further columns of the page to keep.
    """
    month = F.col("month_year") if "month_year" in pages.columns else F.lit(None).cast("string")
    exploded = pages.select(
        F.lit(source).alias("source"),
        F.col("page_id").cast("bigint").alias("page_id"),
        (F.col("page_no").cast("int") if "page_no" in pages.columns else F.lit(None).cast("int")).alias("page_no"),
        month.alias("month_year"),
        *carry,
        F.posexplode(page_record_list(F.col("body"))).alias("record_no", "raw"),
    )
    record, kind = unwrap_record(F.col("raw"))
    return (
        exploded.select(
            "source", "page_id", "page_no", F.col("record_no").cast("bigint").alias("record_no"), "month_year",
            record.alias("record"), kind.alias("kind"), *carry,
        )
        .where(F.col("record").isNotNull())
    )


def record_ids(records: DataFrame) -> DataFrame:
    """The record listing: source, page, position, month, affiliate id and kind."""
    aff = F.when(
        F.col("source") == "roi", F.try_variant_get("record", "$.group_by.aff_id", "bigint")
    ).otherwise(F.try_variant_get("record", "$.id", "bigint"))
    return records.select("source", "page_id", "record_no", "month_year", aff.alias("aff_id"), "kind")
