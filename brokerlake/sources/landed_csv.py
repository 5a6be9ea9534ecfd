"""Rows of landed CSV export files, aligned by header name.

Each landed file is one row (``file_id``, ``report``, window, ``landed_at``,
``body``). Files differ in layout: a column may be missing, columns may come
in another order, an extra ``Comment`` column may appear and names may carry
stray spaces. A positional CSV reader would misalign them, so every file is
read against its own header:

1. the body is split into records by a regular expression that keeps
   quoted fields (with commas, quotes or line breaks) whole; LF and CRLF
   both end a record;
2. each record is split into fields the same way and quotes are removed
   (``""`` is a quote);
3. the first record is the header; names are trimmed, lower-cased, each
   space made ``_``; the position of every wanted column is looked up once
   per file;
4. records with more fields than the header are dropped, shorter ones padded
   with nulls, null tokens become null, and all-null records are dropped.

All steps are built-in expressions. Hundreds of files can lie in one part of
the table, which a single task reads, so files are first dealt out by their id
and then parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.parsing import NULL_TOKENS

# One CSV record with its line ending: quoted fields may hold anything, '""' included.
RECORD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^"\r\n]++)*+(?:\r\n|\n|\r|$)'
# One field of a record (group 1), preceded by a comma; the first field gets one too, so no match is empty.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """The unquoted fields of one record (line ending removed)."""
    text = F.concat(F.lit(","), F.regexp_replace(record, r"(\r\n|\n|\r)$", ""))
    return F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1), _unquote)


def header_name(name: Column) -> Column:
    """Header text as a column name: trimmed, lower-cased, each space made '_'."""
    return F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_"))


def file_layouts(files: DataFrame) -> DataFrame:
    """Each non-empty file with its header as a list of cleaned names."""
    records = F.filter(F.regexp_extract_all(F.col("body"), F.lit(RECORD_PATTERN), 0), lambda r: r != "")
    return (
        files.where(F.col("body").isNotNull() & (F.col("body") != ""))
        .select("*", records.alias("_records"))
        .select(
            "*",
            F.transform(split_fields(F.col("_records")[0]), header_name).alias("layout"),
        )
    )


def landed_records(files: DataFrame, columns: list[str], keep_layout: bool = False) -> DataFrame:
    """One row per kept record of every file: file columns, record_no and the wanted columns as text.

    ``record_no`` 1 is the first record after the header, counted before any
    record is dropped. A wanted column that a file lacks is null; columns
    that are not wanted are ignored. ``keep_layout`` adds the file's header
    names, which tell a missing column from an empty value.
    """
    with_layout = file_layouts(files.repartition("file_id"))
    positions = F.array(*[F.array_position(F.col("layout"), F.lit(c)).cast("int") for c in columns])
    carried = [c for c in files.columns if c != "body"] + (["layout"] if keep_layout else [])
    with_positions = with_layout.select(*carried, F.size("layout").alias("_width"), positions.alias("_pos"), "_records")
    # Records are split inside the generator: a column it makes is computed once, however often later steps and
    # filters read it, while an expression on the record would be repeated in each of them.
    split = F.transform(F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(1))), split_fields)
    fields = with_positions.select(*carried, "_width", "_pos", F.posexplode(split).alias("_i", "_f")).select(
        *carried, (F.col("_i") + 1).cast("bigint").alias("record_no"), "_width", "_pos", "_f"
    )
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    all_null = F.forall(F.col("_f"), lambda x: F.array_contains(tokens, x))
    # With a plain comparison Spark would also parse each header before dealing files out, to test its width for null.
    fields = fields.where((F.size("_f") <= F.coalesce("_width", F.lit(0))) & ~all_null)
    values = []
    for i, name in enumerate(columns):
        pos = F.col("_pos")[i]
        raw = F.when(pos > 0, F.try_element_at(F.col("_f"), pos))
        values.append(F.when(~F.array_contains(tokens, raw), raw).alias(name))
    return fields.select(*carried, "record_no", *values)
