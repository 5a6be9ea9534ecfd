"""Read record payloads written as Python literals with Spark expressions.

Some JSON pages carry a record as text such as
``{'group_by': {'aff_id': 8}, 'ftd': None, 'label': "d'été", 'on': True}``.
The text is split into tokens (quoted strings of either kind, words, and
runs of other characters); strings are written as JSON strings, their escapes
(``\\xa0``, ``\\U0001f600``, ``\\'``) included, and the bare words None, True and
False become null, true and false. Words inside quoted strings are never touched. The result is ordinary JSON for
``from_json``; everything runs on the JVM, row by row, inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens: a single-quoted string, a double-quoted string, a word, a run of other
# characters, or a stray quote.
TOKEN_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|\w+|[^'"\w]+|['"]"""


# Inside a string: an escape with a character code, any other escape, or characters without one.
STRING_PARTS = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|\\.|[^\\]++"
# Escapes that JSON writes differently or not at all; a backslash before a line break joins the lines.
OTHER_ESCAPES = {r"\'": "'", r"\a": r"\u0007", r"\v": r"\u000b", "\\\n": ""}
SHARED_ESCAPES = (r"\n", r"\r", r"\t", r"\b", r"\f", r"\\", r"\"")


def _code_unit(number: Column) -> Column:
    return F.concat(F.lit(r"\u"), F.lpad(F.hex(number.cast("long")), 4, "0"))


def _character(code: Column) -> Column:
    """A character code as one JSON escape, or two beyond the first 65,536."""
    above = code - 0x10000
    pair = F.concat(_code_unit(F.lit(0xD800) + F.shiftright(above, 10)), _code_unit(F.lit(0xDC00) + above.bitwiseAND(0x3FF)))
    return F.when(above < 0, _code_unit(code)).otherwise(pair)


def _json_part(part: Column) -> Column:
    """One of ``STRING_PARTS`` as it stands in a JSON string."""
    out = F.when(~part.startswith("\\"), F.replace(F.replace(part, F.lit('"'), F.lit(r"\"")), F.lit("\t"), F.lit(r"\t")))
    out = out.when(part.rlike(r"^\\[xuU][0-9a-fA-F]{2}"), _character(F.conv(F.substring(part, 3, 8), 16, 10).cast("int")))
    out = out.when(part.rlike(r"^\\[0-7]"), _character(F.conv(F.substring(part, 2, 3), 8, 10).cast("int")))
    for escape, written in OTHER_ESCAPES.items():
        out = out.when(part == escape, F.lit(written))
    return out.when(part.isin(*SHARED_ESCAPES), part).otherwise(F.concat(F.lit("\\"), part))  # unknown: the backslash is text


def _json_string(token: Column) -> Column:
    """A quoted Python string as a JSON string."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    parts = F.regexp_extract_all(inner, F.lit(STRING_PARTS), 0)
    return F.concat(F.lit('"'), F.array_join(F.transform(parts, _json_part), ""), F.lit('"'))


def _translate(token: Column) -> Column:
    return (
        F.when((F.length(token) > 1) & (token.startswith("'") | token.startswith('"')), _json_string(token))
        .when(token == "None", F.lit("null"))
        .when(token == "True", F.lit("true"))
        .when(token == "False", F.lit("false"))
        .otherwise(token)
    )


def python_literal_to_json(text: Column) -> Column:
    """JSON text for a Python-literal record."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, _translate), "")
