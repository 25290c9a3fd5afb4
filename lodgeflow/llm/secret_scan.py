"""Secrets in texts: known forms by pattern, unknown ones by how badly a tokenizer compresses them."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("passw", "secret", "token", "api")

#: A string without spaces of at least this many characters may be a random one.
MIN_RANDOM_CHARS = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARS},}}")
#: Below this many characters per token a string is taken as random.  Prose has four or more.
MIN_CHARS_PER_TOKEN = 2.0
#: Hexadecimal digests of the usual lengths, UUIDs, and plain numbers joined by - _ or /.
KNOWN = re.compile(r"""(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}
    |[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9=+/_-]+)""", re.VERBOSE)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def chars_per_token(string: str, vocabulary: str | None = None) -> float:
    """Characters per token, encoded in pieces of 64 characters so that the time stays linear."""
    encode = _encoding(_vocabulary(vocabulary)).encode_ordinary
    return len(string) / max(1, sum(len(encode(string[i:i + 64])) for i in range(0, len(string), 64)))


def _is_random(string: str, vocabulary: str | None) -> bool:
    return not KNOWN.fullmatch(string.strip("=+/_-")) and chars_per_token(string, vocabulary) < MIN_CHARS_PER_TOKEN


def secret_spans(text: str | None, vocabulary: str | None = None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets in a text, by start and then kind; none for NULL.

    Offsets count code points.  Kinds: ``assign`` (a password, token or key being set to a value of 12 or
    more characters), ``access`` (access key ids), ``hex`` (16 or more hexadecimal digits) and ``random``
    (other strings with few characters per token that are no known kind of digest or identifier; where one of
    the first three kinds covers a part of a string, the parts beside it are strings of their own).
    """
    if not text:
        return []
    lower = text.lower()
    found = [("assign", *m.span()) for m in (ASSIGN.finditer(text) if any(k in lower for k in KEYWORDS) else ())
             if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in (ACCESS.finditer(text) if "AKIA" in text else ())]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = sorted(s[1:] for s in found)
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        parts = []
        while at < len(taken) and taken[at][0] < m.end():
            parts.append((max(reach, m.start()), taken[at][0]))
            reach, at = max(reach, taken[at][1]), at + 1
        parts.append((max(reach, m.start()), m.end()))
        if not KNOWN.fullmatch(m[0]):
            found += [("random", a, b) for a, b in parts if b - a >= MIN_RANDOM_CHARS and _is_random(text[a:b], vocabulary)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def spans(text: Column, vocabulary: str | None = None) -> Column:
    """Column form of `secret_spans`: an array of structs."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, vocabulary)] for t in texts],
                         dtype=object)

    return scan(text)


def redact(text: str | None, mark: str = "[secret]", vocabulary: str | None = None) -> str | None:
    """Put ``mark`` in place of each secret; overlapping ones get a single mark.  NULL stays NULL."""
    if text is None:
        return None
    parts, end = [], 0
    for _, start, stop in secret_spans(text, vocabulary):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redacted(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents with their secrets replaced; ``n_chars``, where present, follows the new text."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, vocabulary=vocabulary) for t in texts], dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
