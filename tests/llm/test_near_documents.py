"""Large groups of edited documents against a comparison of all pairs."""

from __future__ import annotations

import random

from cellarmatch.llm import near_documents

WORDS = [f"w{i}" for i in range(3000)]


def test_a_large_loose_group_needs_few_comparisons(spark, monkeypatch):
    """Most copies are too different from each other, and some share their edits."""
    rng = random.Random(5)

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        return words

    first = [rng.choice(WORDS) for _ in range(200)]
    texts = [first, *(edited(first, rng.choice([3, 8, 9, 10])) for _ in range(250))]
    for branch in [edited(first, 12) for _ in range(12)]:
        texts += [edited(branch, rng.choice([1, 2, 5])) for _ in range(6)]
    sets = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = [x if r == y else r for r in root]
    assert len(set(root)) > 20

    compared, confirm = [], near_documents._confirm
    monkeypatch.setattr(near_documents, "_confirm", lambda pairs, *rest: (compared.append(pairs.count()), confirm(pairs, *rest))[1])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.id: r.component_id for r in near_documents.near_documents(docs, size=3, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == root
    assert sum(compared) < 15 * len(texts)
