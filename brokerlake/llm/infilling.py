"""Fill-in-the-middle rewriting: a text's middle moved to its end, so that a model learns to fill gaps.

A text is cut into *units*: a word with the white space before it, or white
space at the very end. Two cuts, drawn from a checksum of the document's id,
give prefix, middle and suffix. The counts of units before and between the cuts
become the quantifiers of one regular expression for each row, whose groups
capture all three parts in a single match. Their repeats are possessive, so the
match runs in a loop, without a stack that grows with the text.

The markers are plain text. A text that contains one stays as it is, so every
rewritten text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# How each form arranges the captured groups 1 (prefix), 2 (middle) and 3 (suffix), and how it is read back.
ARRANGED = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
WRITTEN = {"psm": rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "spm": rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z"}
RESTORED = {"psm": "$1$3$2", "spm": "$2$3$1"}


def _draw(number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits of the row's ``_digest``, as an unsigned integer."""
    return F.conv(F.substring("_digest", 8 * number + 1, 8), 16, 10).cast("long")


def _by_form(values: dict[str, str], form: str) -> Column:
    return F.when(F.col(form) == "psm", F.lit(values["psm"])).otherwise(F.lit(values["spm"]))


def rearrange(
    docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and each text rewritten for infilling.

    Adds ``units`` (their number), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. About ``percent`` in a hundred texts are rewritten, of these
    ``suffix_first_percent`` as suffix, prefix, middle (``spm``), the others as
    prefix, suffix, middle (``psm``). The rest, empty texts and texts that
    contain a marker are ``plain``: unchanged, with null lengths. A null text
    counts as empty. Rows with the same key get the same draws; a null key draws
    like an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(
        F.col(key),
        whole.alias("_text"),
        F.regexp_count(whole, F.lit(UNIT)).cast("long").alias("units"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256).alias("_digest"),
    )
    one, other = (_draw(i) % (F.col("units") + 1) for i in (0, 1))
    has_marker = F.contains("_text", F.lit(PREFIX)) | F.contains("_text", F.lit(SUFFIX)) | F.contains("_text", F.lit(MIDDLE))
    plain = (F.col("_text") == "") | has_marker | (_draw(2) % 100 >= percent)
    cut = counted.select(
        key, "_text", "units",
        F.least(one, other).alias("_first"),
        F.abs(one - other).alias("_between"),
        F.when(plain, "plain").when(_draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
    )
    unit = f"(?:{UNIT})"
    pattern = F.format_string(r"(?s)\A(%s{%d}+)(%s{%d}+)(.*+)\z", F.lit(unit), "_first", F.lit(unit), "_between")
    rewritten = F.regexp_replace("_text", pattern, _by_form(ARRANGED, "form"))
    written = cut.select(key, "units", "form", F.when(F.col("form") == "plain", F.col("_text")).otherwise(rewritten).alias("output"))

    def place(marker: str) -> Column:
        return F.instr("output", marker)

    # A marker can occur only where one was written: parts without markers cannot form one with their neighbours.
    first_part = F.when(F.col("form") == "psm", place(SUFFIX) - 1).when(F.col("form") == "spm", place(MIDDLE) - place(PREFIX))
    is_changed = F.col("form") != "plain"
    return written.select(
        key, "units", "form",
        (first_part - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(is_changed, F.length("output") - place(MIDDLE) - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
        "output",
    )


def restore(output: str = "output", form: str = "form") -> Column:
    """The original text, from the rewritten one and its form alone."""
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(
        F.regexp_replace(output, _by_form(WRITTEN, form), _by_form(RESTORED, form))
    )
