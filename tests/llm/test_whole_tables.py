"""Secrets and benchmark passages in whole tables, against plain searches of every text."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cellarmatch.llm import leaks, secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KINDS = {
    "assign": (re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def rows(folder, table, key):
    return [(r[key], r["text"] or "") for r in pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=[key, "text"]).to_pylist()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_secrets(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for doc, text in rows(folder, "documents", "doc_id"):
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items())
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        kinds = Counter(rank for _, rank, _ in found)
        want[(doc, kinds[0], kinds[1], kinds[2], sha(",".join(span for *_, span in sorted(found))))] += 1
    got = secrets.document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert Counter(map(tuple, got)) == want
    assert any(sum(row[1:4]) for row in want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_benchmark_passages(spark, request, which):
    folder = request.getfixturevalue(which)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))

    items = {}  # window: the items that have it
    for item, text in rows(folder, "benchmark", "item_id"):
        said = words(text)
        for i in range(max(1, len(said) - 9) if said else 0):
            items.setdefault(tuple(said[i:i + 10]), set()).add(item)
    sizes = {len(window) for window in items}
    want = Counter()
    for doc, text in rows(folder, "documents", "doc_id"):
        said, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(said) - size + 1):
                if (window := tuple(said[i:i + size])) in items:
                    hit.update(range(i, i + size))
                    found |= items[window]
        want[(doc, len(said), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))] += 1
    got = leaks.contaminated_documents(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert Counter(map(tuple, got)) == want
    assert any(row[-1] for row in want)
