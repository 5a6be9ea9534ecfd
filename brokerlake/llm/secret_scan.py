"""Finding secrets in texts, also inside nested encodings.

Plain secrets are assignments (``password = ...``), access keys and long hex
strings. Further ones are hidden: the escapes of a whole text are decoded at
once, again and again until none is left, and every base64 part, on one line or
wrapped over several, is decoded. All layers under a base64 part (compressed,
escaped or encoded again, in UTF-8 or UTF-16) are unwrapped in turn; a layer
met before under the same part is not opened again, so cycles end.

Secrets are placed at the characters of the original text. One under a base64
part takes the whole part, so of its layers only the kinds of secrets count.
They are read in pieces, and memory stays bounded however much a part inflates to.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerlake.llm.common import map_batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ESCAPE = re.compile(
    r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\(?:x5[cC])*x[0-9A-Fa-f]{2})+"
    r"|(?:\\(?:u005[cC])*u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|&(?:#38;)*#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};"
)
# An escape character that was escaped itself, any number of times: "%2525" before the last two digits, for example.
ESCAPED_AGAIN = re.compile(r"(?<=%)(?:25)+(?=[0-9A-Fa-f]{2})|(?<=\\)(?:x5[cC])+(?=x)|(?<=\\)(?:u005[cC])+(?=u)|(?<=&)(?:#38;)+(?=#)")
OPEN_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]?|\\(?:[xuU][0-9A-Fa-f]{0,7})?|&(?:#[xX]?[0-9A-Fa-f]{0,7})?)\Z")
DIGIT = "[A-Za-z0-9+/_-]"
BREAK = r"[\x20\t]{0,40}(?:\r?\n|\\n)[\x20\t]{0,40}"
DIGITS = re.compile(f"{DIGIT}+")
# Lines of base64 digits: one of 19 or more, or several.
BASE64 = re.compile(f"(?<!{DIGIT})(?:{DIGIT}{{19,}}+|{DIGIT}{{4,}}+(?={BREAK}{DIGIT}))(?:{BREAK}{DIGIT}++)*+={{0,2}}")
OPEN_BASE64 = re.compile(rf"(?<!{DIGIT}){DIGIT}++(?:{BREAK}{DIGIT}++)*+[\x20\t\r\n]*(?:\\n?)?[\x20\t]*\Z")
LEAST_DIGITS = 19  # of the shortest secret, such as token=abcdefgh
WIDE = re.compile(rb"(?:[\t-~]\0){6}")  # ASCII characters in UTF-16; the shortest secret has more than twice as many
PIECE = 1 << 20  # bytes or characters of a layer that are held at a time

Data = Callable[[], Iterable[bytes]]  # each call reads the layer from its start
Span = tuple[int, int, int]  # start, kind, end


def plain_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping secrets of each kind, as (start, kind number, end)."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _unescape(escape: str) -> str:
    escape = ESCAPED_AGAIN.sub("", escape)
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    if escape[:2] == "\\x":
        return bytes.fromhex(escape.replace("\\x", "")).decode("utf-8", "replace")
    if escape[:2] == "\\u":
        units = bytes.fromhex(escape.replace("\\u", ""))
        return units.decode("utf-16-be", "replace")
    digits = escape.strip("\\U&#;")
    code = int(digits[1:] if digits[0] in "xX" else digits, 16 if escape[0] == "\\" or digits[0] in "xX" else 10)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The whole of ``text`` with its escapes decoded, and start and end of each decoded character; None without escapes."""
    decoded, runs, at = [], [], 0  # a run: its start and end, and how many decoded characters it gives
    for escape in ESCAPE.finditer(text):
        plain = _unescape(escape.group())
        decoded += [text[at : escape.start()], plain]
        runs += [(at, escape.start(), escape.start() - at), (*escape.span(), len(plain))]
        at = escape.end()
    if not at:
        return None
    starts, ends, counts = np.array([*runs, (at, len(text), len(text) - at)], np.int64).T
    is_escape = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    place = np.arange(len(is_escape)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(starts, counts) + np.where(is_escape, 0, place)
    return "".join([*decoded, text[at:]]), first, np.where(is_escape, np.repeat(ends, counts), first + 1)


def _inflater(head: bytes):
    """A decompressor for data that starts with ``head``; None if it is not compressed."""
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and int.from_bytes(head[:2], "big") % 31 == 0:
        return zlib.decompressobj(47)
    return bz2.BZ2Decompressor() if head[:3] == b"BZh" else None


def _inflated(data: Data) -> Iterator[bytes]:
    """What all compressed members of ``data`` hold, and as it is what follows them or cannot be inflated."""
    inflater, plain, rest = None, False, b""
    for piece in data():
        rest += piece
        while rest and not plain:
            if inflater is None:
                if len(rest) < 3:
                    break
                inflater = _inflater(rest)
                plain = inflater is None
                continue
            try:
                out = inflater.decompress(rest, PIECE)
            except (zlib.error, OSError):
                plain = True
                continue
            yield out
            if inflater.eof:
                rest, inflater = inflater.unused_data.lstrip(b"\0"), None
                continue
            rest = getattr(inflater, "unconsumed_tail", b"")
            while not rest and len(out) == PIECE and not inflater.eof:
                out = inflater.decompress(b"", PIECE)
                yield out
            if inflater.eof:
                rest, inflater = inflater.unused_data.lstrip(b"\0"), None
        if plain:
            yield rest
            rest = b""
    yield rest


def _is_packed(start: bytes) -> bool:
    """Whether data is compressed, not text that happens to start like it."""
    inflater = _inflater(start)
    try:
        return inflater is not None and (len(inflater.decompress(start, 1024)) == 1024 or inflater.eof)
    except (zlib.error, OSError):
        return False


def _decoded(encoded: Callable[[], Iterable[str]]) -> Iterator[bytes]:
    """The bytes of base64 digits that come in pieces, padded or not; a single digit left over is dropped."""
    left = ""
    for piece in encoded():
        left += piece.replace("-", "+").replace("_", "/")
        whole = len(left) // 4 * 4
        yield base64.b64decode(left[:whole])
        left = left[whole:]
    if len(left) > 1:
        yield base64.b64decode(left + "=" * (4 - len(left)))


def _text(data: Data, encoding: str) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    for piece in data():
        yield decoder.decode(piece)
    yield decoder.decode(b"", True)


def _plain_kinds(pieces: Iterable[str]) -> set[int]:
    """Kinds of the plain secrets in a text that comes in pieces."""
    found, text = set(), ""
    for piece in filter(None, pieces):
        if text:
            # Any number of spaces may stand in an assignment; with one, 64 characters hold all that can be unfinished.
            text = re.sub("\x20+", " ", text)
            finished = [m.end() for m in ASSIGN.finditer(text) if m.end() < len(text)]
            text = text[max(0, len(text) - 64, *finished[-1:]) :]
        text += piece
        found.update(kind for _, kind, _ in plain_spans(text))
    return found


def _unescaped_pieces(pieces: Iterable[str]) -> Iterator[bytes]:
    left = ""
    for piece in pieces:
        left += piece
        unfinished = OPEN_ESCAPE.search(left, max(0, len(left) - 12))
        end = unfinished.start() if unfinished else len(left)
        yield ESCAPE.sub(lambda m: _unescape(m.group()), left[:end]).encode("utf-8", "replace")
        left = left[end:]
    yield ESCAPE.sub(lambda m: _unescape(m.group()), left).encode("utf-8", "replace")


def _wrapped(text: str, match: re.Match) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The lines of a match of ``BASE64``, and the runs of lines (first, end) that may be one part wrapped at one width."""
    lines = [m.span() for m in DIGITS.finditer(text, *match.span())]
    # The "n" of a break written as "\\n" is no digit.
    lines = [(a + (text[a - 1 : a + 1] == "\\n"), b) for a, b in lines]
    lines = [(a, b) for a, b in lines if a < b]
    widths, runs = [b - a for a, b in lines], []
    for first in range(len(lines) - 1):
        if first and widths[first - 1] == widths[first]:
            continue
        # Other text may stand before the first digits, so the first line can have another width.
        for width in {widths[first], widths[1]} if first == 0 else {widths[first]}:
            end = first + 1
            while end < len(lines) and widths[end] == width:
                end += 1
            end += end < len(lines) and widths[end] < width
            if end > first + 1 and sum(widths[first:end]) >= LEAST_DIGITS:
                runs.append((first, end))
    return lines, runs


def _digits(text: str, lines: list[tuple[int, int]]) -> str:
    return "".join(text[a:b] for a, b in lines)


def _run_from(pieces: Callable[[], Iterable[str]], start: int) -> Iterator[str]:
    """The base64 digits from character ``start`` on, over line breaks."""
    for piece in pieces():
        part, start = piece[start:], max(0, start - len(piece))
        end = re.match(r"[A-Za-z0-9+/_\r\n-]*", part).end()
        yield part[:end].replace("\r", "").replace("\n", "")
        if end < len(part):
            return


def _parts_of(pieces: Callable[[], Iterable[str]]) -> Iterator[Data]:
    """Every base64 part of a text that comes in pieces, decoded."""

    def parts(text: str) -> Iterator[Data]:
        for match in BASE64.finditer(text):
            lines, runs = _wrapped(text, match)
            for some in [*(lines[a:b] for a, b in runs), *([x] for x in lines if x[1] - x[0] >= LEAST_DIGITS)]:
                yield partial(_decoded, partial(list, (_digits(text, some),)))

    text, start, long = "", 0, False
    for piece in pieces():
        text += piece
        unfinished = OPEN_BASE64.search(text, max(0, len(text) - 2 * PIECE))
        end = unfinished.start() if unfinished else len(text)
        if len(text) - end > PIECE:  # a part too long to hold is read from the layer again
            if not long:
                yield partial(_decoded, partial(_run_from, pieces, start + end))
            long, end = True, len(text)
        else:
            long = long and end == 0
        yield from parts(text[:end])
        text, start = text[end:], start + end
    yield from parts(text)


def _has_escapes(pieces: Iterable[str]) -> bool:
    return any(any(c in p for c in "%\\&") and (ESCAPE.search(p) or OPEN_ESCAPE.search(p, max(0, len(p) - 12))) for p in pieces)


def _layers_in(data: Data, start: bytes, texts: list[Callable[[], Iterator[str]]]) -> Iterator[tuple[Data, bool]]:
    """The layers right under one, and whether each is known to be UTF-8 text."""
    if _inflater(start):
        yield partial(_inflated, data), False
    for text in texts:
        if _has_escapes(text()):
            yield lambda text=text: _unescaped_pieces(text()), True
        yield from ((part, False) for part in _parts_of(text))


def kinds_under(encoded: str) -> set[int]:
    """Kinds of the secrets in all layers under some base64 digits."""
    found, seen = set(), set()
    work = [iter([(lambda: _decoded(lambda: [encoded]), False)])]
    while work and len(found) < len(KINDS):
        data, is_text = next(work[-1], (None, False))
        if data is None:
            work.pop()
            continue
        digest, held, size, wide = hashlib.blake2b(digest_size=16), b"", 0, False
        for piece in data():
            digest.update(piece)
            size += len(piece)
            held += piece[: PIECE - len(held)]
            wide = wide or b"\0" in piece and WIDE.search(piece) is not None
        if digest.digest() in seen:
            continue
        seen.add(digest.digest())
        if size == len(held):
            data = lambda held=held: [held]
        encodings = () if not is_text and _is_packed(held) else ("utf-8", "utf-16-le", "utf-16-be") if wide else ("utf-8",)
        texts = [partial(_text, data, e) for e in encodings]
        for text in texts:
            found |= _plain_kinds(text())
        work.append(_layers_in(data, b"" if is_text else held[:3], texts))
    return found


def _encoded_spans(text: str, known: dict[str, set[int]]) -> Iterator[Span]:
    """Secrets under the base64 parts of ``text``; ``known`` keeps what was found under each."""

    def kinds(lines: list[tuple[int, int]]) -> set[int]:
        digits = _digits(text, lines)
        if digits not in known:
            known[digits] = kinds_under(digits)
        return known[digits]

    for match in BASE64.finditer(text):
        lines, runs = _wrapped(text, match)
        alone = [kinds([x]) if x[1] - x[0] >= LEAST_DIGITS else set() for x in lines]
        ends = [*(b for _, b in lines[:-1]), match.end()]  # the last line has the padding
        covered = [set() for _ in lines]
        for first, end in runs:
            # Where each line shows a secret by itself, the lines are parts of their own.
            for kind in kinds(lines[first:end]).difference(set.intersection(*alone[first:end]), set.intersection(*covered[first:end])):
                yield lines[first][0], kind, ends[end - 1]
                for i in range(first, end):
                    covered[i].add(kind)
        for i, (start, _) in enumerate(lines):
            yield from ((start, kind, ends[i]) for kind in alone[i] - covered[i])


def hidden_spans(text: str) -> set[Span]:
    """Secrets inside encoded parts, placed at the characters of ``text`` that encode them."""
    known: dict[str, set[int]] = {}
    found, starts, ends = set(_encoded_spans(text, known)), None, None
    while layer := _unescaped(text):
        text, first, last = layer
        starts, ends = (first, last) if starts is None else (starts[first], ends[last - 1])
        found.update((int(starts[a]), kind, int(ends[b - 1])) for a, kind, b in [*plain_spans(text), *_encoded_spans(text, known)])
    return found


def scan(text: str) -> list[tuple[str, int, int, bool]]:
    """All secrets of ``text`` by start, then kind: kind, start, end, and whether only decoding shows it."""
    plain = plain_spans(text)
    hidden = hidden_spans(text).difference(plain)
    return [(KINDS[kind], start, end, (start, kind, end) in hidden) for start, kind, end in sorted([*plain, *hidden])]


def redact(text: str) -> str:
    """``text`` with every secret replaced by its kind in brackets; overlapping secrets become one."""
    parts, at = [], 0
    for kind, start, end, _ in scan(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``: an array of (kind, start, end, hidden) in characters, end exclusive.

    Texts are scanned whole; a null text has no secrets.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden", pa.bool_())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("kind", "start", "end", "hidden"), s)) for s in scan(t or "")] for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[key, "secrets"])

    columns = docs.select(key, text)
    secrets = "secrets array<struct<kind: string, start: long, end: long, hidden: boolean>>"
    return map_batches(columns, find, f"`{key}` {columns.schema[0].dataType.simpleString()}, {secrets}")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` redacted; all other columns and null texts stay."""

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index(text)
        texts = pa.array([t if t is None else redact(t) for t in batch.column(at).to_pylist()], batch.schema[at].type)
        return pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return map_batches(docs, clean, docs.schema)
