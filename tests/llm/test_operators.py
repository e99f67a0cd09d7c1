"""Each corpus operator against a plain statement of its rule, on small odd rows.

All texts, credentials, URLs and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellarmatch.llm import (
    configurations,
    leaks,
    near_documents,
    near_lines,
    near_vectors,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
    urls,
)
from cellarmatch.llm.components import components
from cellarmatch.session import Stages
from tests.oracle import assert_same

rng = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "ei", "ou", "ün", "ör")]


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


BASE = prose(120)
EDITED = BASE.replace(BASE.split()[50], "changed", 1)
TEXTS = [None, "", " \t\n", "one", "One", BASE, BASE, EDITED, BASE + " " + prose(3), prose(80),
         prose(30) + "\n" + BASE[:400], "la " * 300, prose(5000), "中文 " + prose(4)]
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(5, BASE, "x"), (None, BASE, "x"), (3, prose(40), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named like the operators' own.
    return spark.createDataFrame(ROWS, "doc_id long, text string, found string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, found string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_near_documents_match_all_pairs(docs, no_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, _ in ROWS:
        w = words((text or "").translate(lower))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter()
    for row, (s, g) in enumerate(zip(sets, group)):
        ids = [ROWS[i][0] for i, other in enumerate(group) if other == g and ROWS[i][0] is not None]
        want[ROWS[row][0], len(s), min(ids), ROWS[row][0] == min(ids)] += 1
    got = near_documents.near_documents(docs, size=3, percent=85)
    assert counted(got.select("id", "n_shingles", "component_id", "kept")) == want
    assert near_documents.near_documents(no_docs).count() == 0


def test_one_of_each_group_keeps_one(docs):
    kept = near_documents.one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = [r.text for r in kept.collect()]
    assert sum(BASE[:200] in (t or "") for t in got) <= 2  # one of the copies, and the longer quotation
    assert None in got and "" in got


@pytest.mark.parametrize("shard", [1, 2000])
def test_repeats_match_window_counts(docs, no_docs, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    size, seen = 35, Counter()
    for _, text, _ in ROWS:
        w = words(text)
        seen.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    want = Counter()
    for doc, text, _ in ROWS:
        w = words(text)
        keep = [True] * len(w)
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                keep[i:i + size] = [False] * size
        left = " ".join(x for x, k in zip(w, keep) if k)
        want[doc, len(w), len(w) - sum(keep), hashlib.sha256(left.encode()).hexdigest(), None if text is None else left] += 1
    assert counted(repeats.cut_repeats(docs, size=size)) == want
    assert repeats.cut_repeats(no_docs).count() == 0


def test_near_lines_keep_the_first(spark, no_docs):
    line = prose(30)
    near = line.replace(line.split()[10], "changed", 1)
    rows = [(2, f"{near}\n\nonly here {prose(6)}"), (1, f"{line}\n{line}\nend"), (3, None), (4, ""), (5, "end")]
    got = {r.row.doc_id: r.found for r in near_lines.drop_near_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == f"{line}\nend" and got[1].n_removed == 1
    assert got[2].text == "\n" + rows[0][1].split("\n")[2] and got[2].n_lines == 3
    assert got[3].text is None and got[4].text == "" and got[5].text == ""
    assert near_lines.drop_near_lines(no_docs).count() == 0


def test_near_lines_compare_long_words_whole(spark):
    # Made-up links, keys and sentences without spaces.
    random_ = random.Random(6)
    key = "".join(random_.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=150))
    chinese = "".join(map(chr, random_.sample(range(0x4E00, 0x9FA5), 120)))
    link = f"https://example.org/{key[:60]}"
    different = ["https://example.org/a", "https://example.org/b", chinese[:10] + "一二三四五", chinese[:10] + "六七八九十",
                 f"{link} {' '.join(VOCABULARY[:12])}", f"{link} {' '.join(VOCABULARY[12:24])}", key[:10] + key[80:], key[:80]]
    near = [chinese, chinese[:4] + "一" + chinese[5:], key, key[:3] + "-" + key[3:]]
    rows = list(enumerate(different + near))
    got = near_lines.drop_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.row.doc_id for r in got if r.found.n_removed} == {len(different) + 1, len(different) + 3}


def test_near_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(30, 16))
    near = np.concatenate([centres, centres[:10] + random_.normal(size=(10, 16)) * 0.1, centres[:1].repeat(20, axis=0)])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(100 + i, v) for i, v in enumerate(odd)]
    got = {r.id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(len(near))] == links.tolist()
    assert all(got[100 + i].n_links == 0 and got[100 + i].kept for i in range(len(odd)))
    assert {got[40 + i].component_id for i in range(20)} == {0}


def test_links_within_loose_groups_count_once(spark):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(12, 64)).repeat(15, axis=0)
    near = centres + random_.normal(size=centres.shape) * 0.22
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    cosines = unit @ unit.T
    assert 0.9 < cosines[cosines > 0.7].min() < 0.94  # whole groups are linked, few pairs are close
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.id: r.n_links for r in got} == dict.fromkeys(range(len(near)), 14)


def test_leaks_in_one_or_many_parts(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, BASE[30:200]), (2, "ONE!"), (3, None), (4, "..."), (None, prose(12))],
                                  "item_id long, text string")
    whole = counted(leaks.find_leaks(docs, items, carry=["doc_id"]).selectExpr(
        "row.doc_id", "found.n_words", "found.n_hit", "array_join(found.items, ',')"))
    assert whole[3, 1, 1, "2"] == 1 and whole[0, 0, 0, ""] == 1
    assert sum(n for (_, _, hit, found), n in whole.items() if "1" in found and hit > 10) >= 5
    monkeypatch.setattr(leaks, "PART_CHARS", 50)
    assert counted(leaks.find_leaks(docs, items, carry=["doc_id"]).selectExpr(
        "row.doc_id", "found.n_words", "found.n_hit", "array_join(found.items, ',')")) == whole
    assert leaks.char_spans("A, bc d", [1, 3]) == [(3, 7)]


def test_secrets():
    token = "ghp_" + "a1B2" * 7 + "xy"
    token += secrets.checksum(token[4:])
    text = f"é Password = 'abc12' api_key: abcdef PASSWD=x{'A' * 9} AKIA{'Z' * 16} AKIAZZ {'0f' * 12} {token} {token[:-1]}0"
    kinds = Counter(kind for _, _, kind in secrets.find_secrets(text))
    assert kinds == {"assign": 2, "access": 1, "hex": 1, "github": 1 + (token[-1] == "0")}
    assert all(text[a:b].strip() == text[a:b] for a, b, _ in secrets.find_secrets(text))
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_token_counts_match_plain_search(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, encoder = token_counts.fit_unigram(docs, path), token_counts.load_encoder(path)
    said = [(text or "").split() for _, text, _ in ROWS]
    used = Counter(piece for w in said for word in w for piece in encoder.encode(word, out_type=str))
    uses = {piece: used[piece] or 0.5 for piece in model.scores}
    assert {p: math.exp(s) * sum(uses.values()) for p, s in model.scores.items()} == pytest.approx(uses)

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + size * model.unknown, best[end - 1][1] - size)]
            options += [(best[s][0] + model.scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in model.scores]
            best.append(max(options))
        return -best[-1][1]

    some = {"▁" + w for w in [*VOCABULARY, *prose(50).split(), "international", "internal", "𐍈x", ""]}
    assert model.counts(some) == {w: plain(w) for w in some}

    got = token_counts.count_tokens(docs, model).select("row.*", "found.n_words", "found.n_tokens")
    assert Counter(map(tuple, got.collect())) == Counter((*row, len(w), sum(plain("▁" + word) for word in w)) for row, w in zip(ROWS, said))
    # Most words get as many tokens as the vocabulary's encoder gives them.
    distinct = {word for w in said for word in w}
    assert sum(plain("▁" + w) == len(encoder.encode(w)) for w in distinct) > 0.9 * len(distinct)
    nothing = token_counts.fit_unigram(no_docs, path)
    assert len(set(nothing.scores.values())) == 1 and token_counts.count_tokens(no_docs, nothing).count() == 0


def test_words_encode_as_the_whole_text_does():
    encoder = packing.WordEncoder(packing.word_tokenizer())
    texts = ["Don't STOP!! It's 5 o'clock...", "\u212a \u212b \u0130 \u1e9e", "\u00c9t\u00e9&&& e\u0301t\u00e9, \u00e0\u00ad \u00df\u00f7 \u00ff#$", "a.b ?! 's it's, x<|endoftext|>",
             *(f"{chr(c)} a{chr(c)} {chr(c)}a." for c in range(0x250)), ""]
    for text, got in zip(texts, encoder.encode(texts)):
        assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0], text


def test_packing_places_every_token_once(docs, no_docs):
    packed = packing.pack_documents(docs, packing.word_tokenizer(), capacity=256, carry=["doc_id"]).collect()
    plain = packing.WordEncoder(packing.word_tokenizer()).tokenizer
    want = Counter(tuple(plain.encode(t or "", add_special_tokens=False).ids + [0]) for _, t, _ in ROWS)
    sequences = {}
    for r in packed:
        assert r.length == len(r.ids) <= 256
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r.length for r in packed) == sum(len(ids) * n for ids, n in want.items())
    assert len(sequences) <= sum(r.length for r in packed) // 256 + 2
    assert packing.pack_documents(no_docs, packing.word_tokenizer()).count() == 0


def test_configurations_cover_the_histogram():
    counts = np.random.default_rng(1).integers(0, 4000, size=257) // np.arange(1, 258)
    counts[0] = 0
    plan = configurations.pack(counts, 256)
    covered = np.zeros_like(counts)
    for filling, times in plan.items():
        assert sum(filling) <= 256
        np.add.at(covered, list(filling), times)
    assert (covered == counts).all()
    assert sum(plan.values()) <= -(-int((counts * np.arange(257)).sum()) // 256) + 2


def test_quality_on_held_out_texts(spark):
    def made(kind):
        text = prose(rng.randint(40, 150))
        if kind == "abuse":
            return text + " " + " ".join(rng.sample(["zwurgl", "krampfix", "blotsch", "nerpel", "stoink"], 3))
        return {"clean": text, "marks": text.replace(" ", "%%% "), "shout": text.upper().replace(" ", "!! "),
                "repeat": " ".join(w + f" {w}" * 4 for w in text.split())}[kind]

    kinds = rng.choices(["clean", "abuse", "marks", "shout", "repeat"], [6, 2, 1, 1, 1], k=900)
    texts = [made(k) for k in kinds]
    weights = quality.train(pa.array(texts[:600]), [int(k == "abuse") for k in kinds[:600]])
    scores = np.concatenate([quality.score(w, weights) for _, w in quality.split_words(
        pa.array(texts[600:]), quality.NOT_LETTER, fold=True)])
    rejected = (scores > 0.5).any(axis=1)
    clean = np.array([k == "clean" for k in kinds[600:]])
    assert rejected[clean].mean() < 0.02 and rejected[~clean].mean() > 0.9
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r.found.abuse for r in quality.score_quality(odd, labels).collect()} == {0.5}


def test_urls(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(urls.page_verdicts(spark, folder), folder, urls.PAGE_VERDICTS_SQL)
    cases = {"http://a.Example.NET/en/x?q=/de/": "allow", "http://example.net/enx/": "block", "http://xnet/": "allow",
             "http://net": "allow", None: "allow", "net/": "allow", "ftp://u.org://net/": "allow"}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, verdict string")
    got = {r.row.url: r.found.verdict for r in urls.judge_urls(pages, urls.rule_table(spark, urls.RULES)).collect()}
    assert got == cases
    with pytest.raises(ValueError):
        urls.rule_table(spark, [("net", "block")])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (200, 201), (201, 200)]
    with Stages(spark) as stages:
        got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), stages).collect()))
    assert got == {**{i: 0 for i in range(1, 21)}, **{100 + i: 100 for i in range(1, 50)}, 201: 200}
