"""Secrets in text and code: known formats, and strings too novel for their surroundings.

Three patterns find assigned values, access keys and long hexadecimal strings.
Beyond them, any long token near a word such as "key" or "auth" is compressed
with zstandard, primed with a dictionary of the text around it and of common
identifiers.  A path, a name or a repeated constant costs a few bytes there; a
random credential costs nearly its full information, and is reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .text_arrays import releasing, row_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words that make the string after them sensitive, or after the name that they are part of.
SENSITIVE = re.compile(r"credential|private|bearer|authori[sz]ation|auth|key|pwd|passwd|secret|token|password", re.ASCII | re.IGNORECASE)
NAME = re.compile(r"[A-Za-z0-9_.-]+")
VALUE = re.compile(r"[A-Za-z0-9+/_=.-]{20,}")
#: What may stand between the word or name and the value.
BETWEEN = re.compile(r"[^A-Za-z0-9\n]{1,8}(?:is[^A-Za-z0-9\n]{1,4})?(?=[A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=.-]{20})", re.IGNORECASE)
#: Names common in code, which are no secrets.
IDENTIFIERS = " ".join("""
    configuration environment application authentication authorization credentials certificate
    public_key private_key primary_key foreign_key access_token refresh_token session_id client_id
    client_secret username password hostname localhost connection_string database timeout version
    example placeholder changeme your-api-key-here xxxxxxxxxxxxxxxxxxxx 00000000000000000000
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 import function return class
    getElementById addEventListener toString ValueError RuntimeException StringBuilder
    """.split()).encode()
CONTEXT_CHARACTERS = 2000
#: Spans before a candidate's surroundings that may still reach into them.
OVERLAPPING = 8
NOVEL_BYTES = 0.6


def marginal_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` adds to an archive which already holds ``around`` and the identifiers."""
    primed = zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        IDENTIFIERS + b" " + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return len(primed.compress(candidate.encode())) - len(primed.compress(b""))


def _is_novel_part(text: str, start: int, end: int, sensitive: list[tuple[int, int]]) -> bool:
    value = text[start:end]
    if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
        return False
    low, high = max(0, start - CONTEXT_CHARACTERS), end + CONTEXT_CHARACTERS
    copies = [(a, b) for a, b in sensitive if a < end and b > start or value in text[a:b] or text[a:b] in value]
    around, at = [], low
    for a, b in sorted([(start, end), *copies]):
        around.append(text[at:max(at, min(a, high))])
        at = max(at, b)
    around.append(text[at:high])
    return marginal_bytes(value, "".join(around)) >= NOVEL_BYTES * len(value)


def is_novel(text: str, start: int, end: int, sensitive: list[tuple[int, int]] = ()) -> bool:
    """Whether ``text[start:end]``, or a long part of it between dots, is incompressible next to the text around it.

    Its copies in other ``sensitive`` spans are no sign of a constant and do not count as text around it.
    """
    parts = [(start + m.start(), start + m.end()) for m in re.finditer(r"[^.]{20,}", text[start:end])]
    return any(_is_novel_part(text, s, e, sensitive) for s, e in dict.fromkeys([(start, end), *parts]))


def _candidates(text: str) -> list[tuple[int, int]]:
    """Strings of 20 characters or more that follow a sensitive word, or the name it is part of.

    Where one string holds further sensitive words, it counts as a whole, and so does each part
    up to the next such word.  The parts hardly overlap, so all of them together are
    not much longer than the text.
    """
    starts: dict[int, int] = {}
    words, names, name_end = [], NAME.finditer(text), 0
    for word in SENSITIVE.finditer(text):
        while name_end < word.end():
            name_end = next(names).end()
        for end in {word.end(), name_end}:
            if end not in starts:
                value = BETWEEN.match(text, end)
                starts[end] = value.end() if value else -1
            if starts[end] >= 0 and words[-1:] != [word.start()]:
                words.append(word.start())
    found, values, value_end, trimmed = set(), VALUE.finditer(text), 0, 0
    for start in sorted({s for s in starts.values() if s >= 0}):
        if value_end <= start:
            while value_end <= start:
                value = next(values)
                value_end = value.end()
            trimmed = value.start() + len(value[0].rstrip("."))
            found.add((start, trimmed))
        after = bisect_right(words, start - 1)
        # A word right at the beginning is the value's own.
        after += after < len(words) and words[after] == start
        found.add((start, min(trimmed, words[after]) if after < len(words) else trimmed))
    return sorted((s, e) for s, e in found if e - s >= 20)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) by start, then kind; the known formats, and novel strings that reach beyond them."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known = sorted((a, b) for a, b, _ in found)
    reached = list(accumulate((b for _, b in known), max))
    novel = _candidates(text)
    sensitive = sorted({*novel, *known})
    for s, e in novel:
        before = bisect_right(known, (s, len(text)))
        if before and reached[before - 1] >= e:
            continue
        near = sensitive[max(0, bisect_left(sensitive, (s - CONTEXT_CHARACTERS,)) - OVERLAPPING):
                         bisect_left(sensitive, (e + CONTEXT_CHARACTERS,))]
        if is_novel(text, s, e, near):
            found.append((s, e, "novel"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def spelled(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span, overlapping ones as one, replaced by ``[SECRET]``."""
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


_SCHEMA = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"


def scan_secrets(df: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """``df`` with counts and spans of the secrets in each whole ``text`` (null: no text, no secrets).

    spans lists ``kind:start:end`` in code points, end exclusive; base_sha256 is the
    digest of the three known formats' part of it.  With ``redact`` the text itself
    has its secrets replaced.  Columns of the added names in ``df`` are replaced.
    """
    added = StructType.fromDDL(_SCHEMA)
    base = df.drop(*added.names)
    at, names = base.columns.index(text), [*base.columns, *added.names]

    def scan(batches):
        for batch, _ in row_slices(batches, at):
            columns = batch.columns
            texts = columns[at].to_pylist()
            rows = []
            for i, t in enumerate(texts):
                spans = find_secrets(t) if t else []
                kinds = [k for _, _, k in spans]
                known = spelled([s for s in spans if s[2] != "novel"])
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(known.encode()).hexdigest(), spelled(spans)))
                if redact and spans:
                    texts[i] = redacted(t, spans)
            if redact:
                columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(list(v), pa.string() if i > 3 else pa.int64()) for i, v in enumerate(zip(*rows, strict=True)))],
                names=names)

    return base.mapInArrow(releasing(scan), StructType([*base.schema, *added]))
