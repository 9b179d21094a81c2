"""Finds secrets in texts by reading assignments as source code and configuration do.

Three fixed patterns find credentials by their shape. Beyond them, assignments such as
``db_password = "..."``, ``"apiKey": "..."`` or ``export TOKEN=...`` are read into pairs of a
name and a literal. A name that is assigned another name takes over its literal, and a
literal counts as a secret if a sensitive name holds it and it looks like no ordinary word.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

#: Credentials by shape; letters of the first pattern's keywords match in either case, ASCII only.
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "named")

#: A name that ends where an operator or the blanks before it begin.
_BEFORE = re.compile(r"""([A-Za-z_][\w.\-]*)["'\]]{0,2}\Z""", re.ASCII)
_NAME_CHARS = 90
_OPERATOR = re.compile("[:=]")
_ASSIGNS = re.compile(r"(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+(\()?+")
#: Quoted literals end at their closing quote; those in three quotes and keys in PEM form run over several lines.
_QUOTED = re.compile(
    r"""(?:[rbufRBUF]{1,2}(?=["']))?+(?:"{3}((?:[^"\\]|\\[\s\S]|"(?!""))++)"{3}|'{3}((?:[^'\\]|\\[\s\S]|'(?!''))++)'{3}"""
    r"""|"((?:[^"\\\n]|\\[\s\S])++|-----BEGIN [^"]++)"|'((?:[^'\\\n]|\\[\s\S])++|-----BEGIN [^']++)')"""
)
_BARE = re.compile(r"""[^\s"',;(){}\[\]<>]++""")
#: What joins two quoted literals into one: blanks, a plus sign or an escaped line end; in brackets also a plain line end.
_JOINS = re.compile(r"[ \t]*+(?:(?:\+|\\\n)\s*+)?+(?=[rbufRBUF]{0,2}[\"'])")
_JOINS_IN_BRACKETS = re.compile(r"\s*+(?:\+\s*+)?+(?=[rbufRBUF]{0,2}[\"'])")
#: The rest of a type or of a first target, when the name just read is assigned to itself.
_ASSIGNED_ON = re.compile(r"(?:\[[^\]\n]{0,100}\])?[ \t]*+=(?![=>])")
#: Shell and environment files hold bare words as literals: there, a reference starts with a dollar sign.
_SHELL_LINE = re.compile(r"(?:export[ \t]++)?[A-Za-z_]\w*+=\Z", re.ASCII)
_SENSITIVE = re.compile(r"pass(?:word|wd|phrase)?$|pwd$|secret|token|api_?key|access_?key|private_?key|credential|auth_?key", re.I | re.A)
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
#: What a PEM block has besides its content: its first and last line, and line ends, also escaped ones.
_PEM_FRAME = re.compile(r"-----[A-Z0-9 ]+-----|\\[nrt]|\s")
LEAST_SCORE = 0.5


def literal_score(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 1: by length, variety of characters and digits.

    A key in PEM form is judged by its content, any other literal with blanks by those of its
    words that mix letters and digits, as in ``Bearer`` and a token.
    """
    if value.lstrip().startswith("-----BEGIN "):
        value = _PEM_FRAME.sub("", value)
    elif " " in value:
        return max((literal_score(w) for w in value.split() if re.search("[0-9]", w) and re.search("[A-Za-z]", w)), default=0.0)
    if len(value) < 8:
        return 0.0
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * min(1.0, kinds / 2)


def _name_before(text: str, start: int, end: int) -> re.Match | None:
    """The whole name that ends at ``end``, not reaching back beyond ``start``."""
    width = _NAME_CHARS
    while True:
        low = max(start, end - width)
        name = _BEFORE.search(text, low, end)
        if not name or name.start() > low or low == start:
            return name
        width *= 2


def _quoted(text: str, at: int, joins: re.Pattern) -> tuple[int, int, int, str] | None:
    """The quoted literal at ``at``, with those joined to it: start and end of its content, end of its quotes, value."""
    part, start, values = _QUOTED.match(text, at), None, []
    while part:
        first, end = part.span(part.lastindex)
        start = first if start is None else start
        values.append(part[part.lastindex])
        after = part.end()
        more = joins.match(text, after)
        part = _QUOTED.match(text, more.end()) if more else None
    return (start, end, after, "".join(values)) if values else None


def _is_shell_line(text: str, name: int, start: int, end: int) -> bool:
    line = text.rfind("\n", max(0, name - _NAME_CHARS), name) + 1
    return text[end : end + 1] in ("", "\n", "\r") and bool(_SHELL_LINE.match(text, line, start))


def _named(text: str) -> list[tuple[int, int]]:
    """Literals that sensitive names hold, directly or through other names.

    A bare word that reads as a name is a reference: it stands for the literal that the name
    holds, and for none if that is unknown. With a type (``password: str = "..."``) or several
    targets, each name before the literal holds it.
    """
    held: dict[str, tuple[int, int, str]] = {}
    spans, last, targets, assigned_on = set(), 0, [], -1
    for operator in _OPERATOR.finditer(text):
        at = operator.start()
        if at < last:
            continue
        end = at
        while end > last and text[end - 1] in " \t":
            end -= 1
        name = _name_before(text, last, end)
        assigns = _ASSIGNS.match(text, at) if name else None
        if not assigns:
            continue
        targets = [*targets, name[1]] if at == assigned_on else [name[1]]
        quoted = _quoted(text, assigns.end(), _JOINS_IN_BRACKETS if assigns[1] else _JOINS)
        if quoted:
            last, literal = quoted[2], (quoted[0], quoted[1], quoted[3])
        else:
            bare = _BARE.match(text, assigns.end())
            if not bare:
                continue
            start, stop = bare.span()
            literal = (start, stop, bare[0])
            if _NAME.fullmatch(bare[0]):
                on = _ASSIGNED_ON.match(text, stop)
                if on:
                    assigned_on = on.end() - 1
                    continue
                if not _is_shell_line(text, name.start(), start, stop):
                    literal = held.get(bare[0]) if text[stop : stop + 1] not in ("(", "[") else None
            last = stop
        for target in targets:
            if literal:
                held[target] = literal
            else:
                held.pop(target, None)
        if literal and any(map(_SENSITIVE.search, targets)) and literal_score(literal[2]) >= LEAST_SCORE:
            spans.add(literal[:2])
    return sorted(spans)


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All findings as (start, kind, end) in code points, sorted; ``kind`` is a place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(start, 3, end) for start, end in _named(text)]
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, written = ([], [], []), [], []
        for text in batch.column(1):
            spans = find_spans(text.as_py() or "")
            base = [x for x in spans if x[1] < 3]
            for kind, out in enumerate(counts):
                out.append(sum(x[1] == kind for x in base))
            digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
            written.append(_written(spans))
        arrays = [*(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()), pa.array(written, pa.string())]
        names = [batch.schema.names[0], "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists every finding as ``kind:start:end`` in code points, end exclusive.
    The counts and the SHA-256 cover the three fixed patterns; spans of kind ``named`` are
    literals that only the assignments around them give away. Null and empty texts have no
    findings, and repeated rows are scanned each.
    """
    result = StructType([documents.schema[doc_id]])
    for name in ("n_assign", "n_access", "n_hex"):
        result = result.add(name, LongType())
    result = result.add("base_sha256", StringType()).add("spans", StringType())
    return documents.select(doc_id, text).mapInArrow(_scan, result)
