"""Find secrets in texts: keyword automaton first, patterns only near its hits.

One Aho-Corasick pass over the lower-cased text finds the keywords with which
secrets begin. Only at those places is the kind's pattern tried, anchored
there. Long hexadecimal runs have no keyword; they are tried where a run of 24
such characters starts, which a compiled pattern finds by itself.

Kinds, all given as half-open ranges of code points:

* ``assign``: a value of 6 or more characters assigned to a name such as
  ``password`` or ``api_key``
* ``access``: ``AKIA`` and capitals or digits, 20 or more characters in all
* ``hex``: 24 or more lower-case hexadecimal digits
* ``github``, ``npm``: tokens whose last 6 characters hold, in base 62, the
  CRC-32 of the 30 characters after the prefix; a wrong checksum is no token

Per kind, matches are leftmost and do not overlap; a match that is too short
uses up its characters but is not reported.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellarmatch.llm.rows import annotate, struct_of
from cellarmatch.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

FOUND = StructType([StructField(f"n_{k}", LongType()) for k in KINDS]
                   + [StructField("base_sha256", StringType()), StructField("spans", StringType())])


def checksum(body: str) -> str:
    """The six base-62 digits that close a token with this body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _match(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """The end of the kind's match at this place and whether it is a secret."""
    if kind == "assign":
        m = ASSIGN.match(text, at)
        return m and (m.end(), len(m[1]) >= 6)
    if kind == "access":
        m = ACCESS.match(text, at)
        return m and (m.end(), m.end() - at >= 20)
    m = CHECKED.match(text, at)
    return m and (m.end(), checksum(m[1]) == m[2])


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) by start, then kind as listed in ``KINDS``."""
    if not text:
        return []
    # Lower-casing the encoded text touches A-Z alone and keeps every offset.
    lower = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode(
        "utf-8", "surrogatepass")
    spans, past = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end - size + 1, kind) for end, (kind, size) in _automaton().iter(lower))
    for at, kind in hits:
        if at >= past[kind] and (m := _match(kind, text, at)):
            past[kind] = m[0]
            if m[1]:
                spans.append((at, m[0], kind))
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _report(texts: pa.Array) -> pa.StructArray:
    columns = {f.name: [] for f in FOUND}
    for text in texts.to_pylist():
        spans = find_secrets(text)
        for kind in KINDS:
            columns[f"n_{kind}"].append(sum(s[2] == kind for s in spans))
        said = [(kind, f"{kind}:{start}:{end}") for start, end, kind in spans]
        columns["base_sha256"].append(hashlib.sha256(
            ",".join(s for kind, s in said if kind in BASE_KINDS).encode()).hexdigest())
        columns["spans"].append(",".join(s for _, s in said))
    return struct_of(columns, FOUND)


def scan_secrets(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """For every row: the ``carry`` columns (all by default) in ``row``, and in
    ``found`` a count per kind, all spans as ``kind:start:end`` joined by commas,
    and a SHA-256 over those of the base kinds. A null text counts as empty."""
    return annotate(docs, text, _report, FOUND, docs.columns if carry is None else carry)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, counts per kind, digest and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, carry=["doc_id"]).select("row.doc_id", "found.*")
