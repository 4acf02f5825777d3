"""Secrets in texts: all rules in one pass over the bytes.

The rules are compiled into one deterministic automaton, which marks the lines
that hold a match.  Exact places are then read off those lines alone; only a private
key goes on below its line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from matchframe.llm.automaton import compile_patterns
from matchframe.llm.text import NEWLINE, separated, slabs


class Rule(NamedTuple):
    """A ``head`` and a run of ``tail`` characters, at least ``least`` of them.  No part may match a line break."""

    kind: str
    head: str
    tail: str
    least: int


def either_case(words: str) -> str:
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


#: Characters of a tail that the automaton waits for (three times as many without a head).
#: Counting further would multiply its states; the exact length is checked after.
MARKED = 4

KEYWORD = either_case("(password|passwd|secret|token|api_?key)")
RULES = (
    Rule("assign", KEYWORD + r"""["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("repository", "gh[pousr]_", "[A-Za-z0-9]", 20),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    Rule("signed", "eyJ[A-Za-z0-9_-]+[.]eyJ", "[A-Za-z0-9_.-]", 20),
    Rule("private", "-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?", "-", 5),
)

KEY_END = re.compile(r"""(?:\s|\\[nr]|["'>,+])*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-*""")
#: A key's headers, then long runs of base64 and shorter ones that fill a line.
#: Line breaks may be written as ``\n``, and lines be indented or quoted.
KEY_BODY = re.compile(
    r"""(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*+)*+"""
    r"""(?:(?:\s|\\[nr]|["'>,])*+[A-Za-z0-9+/=]{24,}+"""
    r"""|["',\x20\t]*+(?:\r?\n|(?:\\r)?\\n)["'>\x20\t]*+[A-Za-z0-9+/=]++(?=["']|[,\x20\t]*+(?:[\r\n\\]|\Z)))*+"""
)


def key_end(text: str, start: int) -> int:
    """Where the private key ends whose first line ends at ``start``; without a key below it, that line is all."""
    body = KEY_BODY.match(text, start).end()
    end = KEY_END.match(text, body)
    return end.end() if end else body


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (``text`` and any other columns) with the secrets found in each text.

    Adds ``secrets``: an array of ``kind``, ``start`` and ``end`` in characters, end
    exclusive, by start and then by the rules' order.  Per kind the leftmost matches
    that do not overlap are taken, each as long as possible, and those with too
    short a tail dropped.  A null or empty text has none.  A column ``secrets`` is
    replaced.
    """
    automaton = compile_patterns([f"{r.head}{r.tail}{{{min(r.least, MARKED if r.head else 3 * MARKED)}}}" for r in rules])
    exact = [re.compile(f"(?:{r.head})({r.tail}+)") for r in rules]

    def find(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Per text with matches: start, rule, end."""
        data, offsets = separated(data, offsets)
        hits = automaton.accepted(data)
        breaks = np.flatnonzero(data == NEWLINE)
        found: dict[int, list] = {}
        whole = (-1, "")
        for line in np.unique(np.searchsorted(breaks, hits)):
            begin = breaks[line - 1] + 1 if line else 0
            row = int(np.searchsorted(offsets, begin, "right")) - 1
            before = data[offsets[row] : begin]
            skipped = len(before) - np.count_nonzero(before & 0xC0 == 0x80)
            text = data[begin : breaks[line]].tobytes().decode()
            for k, pattern in enumerate(exact):
                for m in pattern.finditer(text):
                    if m.end() - m.start(m.lastindex) >= rules[k].least:
                        end = skipped + m.end()
                        if rules[k].kind == "private":
                            if whole[0] != row:
                                whole = row, data[offsets[row] : offsets[row + 1] - 1].tobytes().decode()
                            end = key_end(whole[1], end)
                        found.setdefault(row, []).append((skipped + m.start(), k, end))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slabs(batches, "text", 1 << 22):
            found = find(data, offsets)
            spans = [
                [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(found.get(i, ()))]
                for i in range(batch.num_rows)
            ]
            spans = pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "secrets"])

    docs = docs.drop("secrets")
    span = StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    schema = StructType([*docs.schema]).add("secrets", ArrayType(span))
    return docs.mapInArrow(scan, schema)


def redact(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``scanned`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are."""
    text = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= a["at"],
                F.concat(a["text"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(mask)),
            )
            .otherwise(a["text"])
            .alias("text"),
        ),
        lambda a: F.concat(a["text"], F.substring("text", a["at"] + 1, F.char_length("text"))),
    )
    out = scanned.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))).drop("secrets")
    if "n_chars" in out.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(out.schema["n_chars"].dataType))
    return out
