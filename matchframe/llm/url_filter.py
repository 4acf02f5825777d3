"""URL filters: glob rules simulated all at once, bit by bit.

Each rule is a row of characters and stars.  Its states are bits, and all rules
lie side by side in a few 64-bit words.  Reading a character shifts every state on
where the character fits (Shift-And) and keeps the states that stand at a star.
All URLs of a batch advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

OTHER = 128  # stands for all characters beyond ASCII


class HostRule(NamedTuple):
    """Fits ``host`` and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
)

#: Globs over host and path that block what no host rule decides.
#: A ``*`` before the first slash stays within the host.  An empty path counts as ``/``.
BLOCK_GLOBS = ("*pills*/*", "*casino*/*", "*-bets.*/*", "ads.*/*", "ads-*/*", "*.ads.*/*", "*/wp-login*", "*/*.exe")

URL = re.compile(r".*?://([^/?#]*)([^?#]*)", re.S)


class GlobSet:
    """Packed masks of several globs."""

    def __init__(self, globs: list[str]) -> None:
        letters = [g.replace("*", "") for g in globs]
        starts = np.cumsum([0] + [len(x) + 1 for x in letters])
        self.words = -(-int(starts[-1]) // 64)
        self.begin, self.last = 0, [int(s) - 1 for s in starts[1:]]
        step, stay = [0] * (OTHER + 1), [0] * (OTHER + 1)
        for glob, start in zip(globs, starts.tolist()):
            self.begin |= 1 << start
            at, in_host = start, True
            for sign in glob:
                if sign == "*":
                    for c in range(OTHER + 1):
                        if not (in_host and c == ord("/")):
                            stay[c] |= 1 << at
                    continue
                at += 1
                step[ord(sign)] |= 1 << at
                in_host &= sign != "/"
        self.begin, self.step, self.stay = self._pack([self.begin])[0], self._pack(step), self._pack(stay)

    def _pack(self, masks: list[int]) -> np.ndarray:
        return np.array([[m >> 64 * w & (1 << 64) - 1 for w in range(self.words)] for m in masks], np.uint64)

    def match(self, texts: list[str]) -> np.ndarray:
        """Per text and glob, whether the glob fits the whole text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        chars = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le"), np.uint32)
        chars = np.minimum(chars, OTHER)
        heads = np.cumsum(lengths) - lengths
        states = np.tile(self.begin, (len(texts), 1))
        for i in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -i, "left"))
            c, now = chars[heads[:live] + i], states[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:live] = moved & self.step[c] | now & self.stay[c]
        fits = np.empty((len(texts), len(self.last)), bool)
        for g, bit in enumerate(self.last):
            fits[order, g] = states[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return fits


def canonical(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    found = URL.match(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


def judge_urls(
    pages: DataFrame, host_rules: tuple[HostRule, ...] = HOST_RULES, block_globs: tuple[str, ...] = BLOCK_GLOBS
) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``) whether its URL may be used.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting host rule
    as host and path, or null) and ``verdict`` (``allow`` or ``block``): that rule's,
    else ``block`` if a glob fits, else ``allow``.  A null URL, or one without
    ``://``, has an empty host and path and is allowed.
    """
    ranked = sorted(host_rules, key=lambda r: -len(r.host + r.path))
    globs = [g for r in ranked for g in (f"{r.host}{r.path}*", f"*.{r.host}{r.path}*")]
    masks = GlobSet([*globs, *block_globs])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [canonical(u) for u in batch.column("url").to_pylist()]
            fits = masks.match([host + path for host, path in parts])
            bare = [i for i, (host, path) in enumerate(parts) if host and not path]
            fits[bare, len(globs) :] = masks.match([parts[i][0] + "/" for i in bare])[:, len(globs) :]
            own = fits[:, : len(globs)].reshape(len(parts), len(ranked), 2).any(2)
            chosen = np.where(own.any(1), own.argmax(1), -1)
            blocked = fits[:, len(globs) :].any(1)
            rules = [ranked[k].host + ranked[k].path if k >= 0 else None for k in chosen]
            verdicts = [ranked[k].verdict if k >= 0 else "block" if b else "allow" for k, b in zip(chosen, blocked)]
            columns = [[h for h, _ in parts], [p for _, p in parts], rules, verdicts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    pages = pages.select("page_id", "url")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
