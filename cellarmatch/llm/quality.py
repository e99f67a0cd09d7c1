"""Tell prose from noise and abuse with a linear scorer trained on weak labels.

Simple heuristics vote on a bounded sample of documents. Each is right only some
of the time and may abstain. Expectation-maximisation estimates how often each
votes which way on either class, and from that the probability of the class of
every sampled document. These probabilities are the labels on which a linear
model over hashed words, word beginnings and text statistics is trained. The
model then scores all documents.

Two traits are scored apart: ``noise`` (symbols, tables, repetition, shouting) and
``abuse`` (words that labelled abusive documents share and others lack).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cellarmatch.llm.rows import annotate, struct_of
from cellarmatch.llm.words import UPPER, Words, split_words
from cellarmatch.sources.tables import read_table

SAMPLE = 10_000  # labelled documents used for training, chosen by the hash of their id
BITS = 20        # hashed features: 2**BITS
BEGINNINGS = (5, 6, 7, 8)  # bytes of a word that are a feature of their own
BAD, GOOD, ABSTAIN = 0, 1, 2
TRAITS = ("noise", "abuse")
FOUND = StructType().add("noise", DoubleType()).add("abuse", DoubleType())

NOT_LETTER = np.array([not (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80) for b in range(256)])
MARKS = np.isin(np.arange(256), list(b"!#$%&*|<>{}~^=_\\"))
# Marks, capitals, repeats, words said earlier: above which share each speaks for
# noise, and below which against.
HIGH = np.array([0.04, 0.4, 0.2, 0.95])
LOW = np.array([0.02, 0.2, 0.1, 0.9])
# Each labeller looks at some of them, and each kind of noise concerns two labellers.
LABELLERS = ([0, 1], [1, 2, 3], [0, 2, 3])


def statistics(words: Words) -> np.ndarray:
    """Per text, all between 0 and 1: marks among its bytes, capitals among its
    bytes, words that repeat the one before, and words said earlier in the text."""
    size = np.maximum(np.diff(words.offset), 1)
    number = np.maximum(words.counts(), 1)

    def share(flags: np.ndarray, edges: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]) / of

    text = np.repeat(np.arange(len(words)), words.counts())
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hash, text))
    seen = np.zeros(len(text), dtype=bool)
    seen[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.stack([share(MARKS[words.data], words.offset, size), share(UPPER[words.data], words.offset, size),
                     share(again, words.first, number), share(seen, words.first, number)], axis=1)


def features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features as (text, feature) in order, and the statistics.

    ``wanted`` flags the features to return; the others are left out early.
    """
    stats = statistics(words)
    text = np.repeat(np.arange(len(words)), words.counts())
    shift, size = np.uint64(64 - BITS), words.end - words.start
    found = [(text, words.hash >> shift)]
    for n in BEGINNINGS:
        long = size >= n
        found.append((text[long], (words.prefixes(n)[long] * np.uint64(2 * n + 1)) >> shift))
    # A statistic in steps of 0.05 is a feature as well: one of the first numbers.
    levels = (np.arange(stats.shape[1]) * 21 + np.round(stats * 20)).astype(np.uint64)
    found.append((np.repeat(np.arange(len(words)), stats.shape[1]), levels.ravel()))
    both = [(t if wanted is None else t[wanted[f]], f if wanted is None else f[wanted[f]]) for t, f in found]
    keys = np.unique(np.concatenate([(t.astype(np.int64) << BITS) | f.astype(np.int64) for t, f in both]))
    return keys >> BITS, keys & ((1 << BITS) - 1), stats


def fingerprints(words: Words) -> np.ndarray:
    """A number per text that copies share, near ones mostly: the smallest hash of
    its three-word runs."""
    found = np.full(len(words), np.iinfo(np.uint64).max)
    start, text = words.run_starts(3)
    np.minimum.at(found, text, words.runs(3)[start])
    return found


def noise_votes(stats: np.ndarray) -> np.ndarray:
    """One column per labeller: bad if one of its statistics is high, good if all are low."""
    votes = np.full((len(stats), len(LABELLERS)), ABSTAIN)
    for k, seen in enumerate(LABELLERS):
        votes[(stats[:, seen] < LOW[seen]).all(axis=1), k] = GOOD
        votes[(stats[:, seen] > HIGH[seen]).any(axis=1), k] = BAD
    return votes


def abuse_votes(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, folds: int = 3) -> np.ndarray:
    """One column per fold of the labelled rows, each with a word list of its own.

    A fold's list is made from the other folds: features found in at least 3 and in
    1 % of their abusive texts, and hardly in others. Two of them in a text speak for abuse, none speaks against.
    """
    fold = np.arange(len(labels)) % folds
    votes = np.full((len(labels), folds), ABSTAIN)
    for k in range(folds):
        inside = fold[text] != k
        bad = np.bincount(feature[inside & (labels[text] == 1)], minlength=1 << BITS)
        good = np.bincount(feature[inside & (labels[text] == 0)], minlength=1 << BITS)
        least = max(3, 0.01 * (labels[fold != k] == 1).sum())
        rarer = max(1, (labels == 0).sum()) / max(1, (labels == 1).sum())
        listed = (bad >= least) & (bad * rarer > 20 * good) & (bad > 4 * good)
        hits = np.bincount(text[listed[feature]], minlength=len(labels))
        votes[hits >= 2, k] = BAD
        votes[hits == 0, k] = GOOD
    return votes


def estimate_labels(votes: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is bad, and per labeller how often it votes bad,
    good or not at all on bad rows and on good ones: shape (labeller, class, vote).

    Labellers are taken to err independently of each other within a class. The
    first guess is that one vote for bad is enough.
    """
    bad = np.where((votes == BAD).any(axis=1), 0.9, 0.1)
    cast = np.stack([votes == v for v in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    accuracy = np.zeros((votes.shape[1], 2, 3))
    for _ in range(rounds):
        log_odds = np.log((bad.sum() + 1) / (len(bad) - bad.sum() + 1))
        for side, weight in enumerate((bad, 1 - bad)):
            seen = np.einsum("n,nkv->kv", weight, cast) + 0.1
            accuracy[:, side] = seen / seen.sum(axis=1, keepdims=True)
        log_odds = log_odds + np.einsum("nkv,kv->n", cast, np.log(accuracy[:, 0] / accuracy[:, 1]))
        bad = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return bad, accuracy


def train_scorer(text: np.ndarray, feature: np.ndarray, target: np.ndarray,
                 rounds: int = 200, sparsity: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression over present features; the last is the bias.

    Features that are as common in one class as in the other start and stay at
    zero, and steps pull the others towards it, so long texts do not add up noise.
    """
    weights = np.zeros((1 << BITS) + 1)
    n = len(target)
    if not n:
        return weights
    mean = target.mean()
    count = np.bincount(feature, minlength=1 << BITS)
    excess = np.bincount(feature, target[text] - mean, minlength=1 << BITS)
    telling = np.flatnonzero((count >= 3) & (excess**2 > 16 * count * mean * (1 - mean)))
    place = np.full(1 << BITS, -1)
    place[telling] = np.arange(len(telling))
    told = place[feature] >= 0
    text, column = text[told], place[feature[told]]

    w, moved = np.zeros(len(telling) + 1), np.zeros(len(telling) + 1)
    w[-1] = np.log((mean + 1e-3) / (1 - mean + 1e-3))
    for _ in range(rounds):
        total = np.bincount(text, w[column], minlength=n) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.append(np.bincount(column, error[text], minlength=len(telling)), error.sum())
        moved += slope**2
        step = 0.5 / np.sqrt(moved + 1)
        w -= step * slope
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - step[:-1] * sparsity, 0)
    weights[telling], weights[-1] = w[:-1], w[-1]
    return weights


def train(texts: pa.Array, abusive: Sequence[int]) -> np.ndarray:
    """Weights for both traits, one row each, from labelled sample texts."""
    parts, stats, copies = [], [], []
    for lo, words in split_words(texts, NOT_LETTER, fold=True):
        text, feature, some = features(words)
        parts.append(((text + lo).astype(np.int32), feature.astype(np.int32)))
        stats.append(some)
        copies.append(fingerprints(words))
    if not parts:
        return np.zeros((2, (1 << BITS) + 1))
    text, feature = (np.concatenate(x) for x in zip(*parts))
    # One of each group of copies, or the words of a much copied text look telling.
    first = np.sort(np.unique(np.concatenate(copies), return_index=True)[1])
    place = np.full(len(texts), -1)
    place[first] = np.arange(len(first))
    # Rare features tell nothing and are most of all: without them little memory is needed.
    used = (place[text] >= 0) & (np.bincount(feature, minlength=1 << BITS) >= 3)[feature]
    text, feature = place[text[used]].astype(np.int32), feature[used]
    del parts, used
    votes = noise_votes(np.concatenate(stats)[first]), abuse_votes(text, feature, np.asarray(abusive)[first])
    return np.stack([train_scorer(text, feature, estimate_labels(v)[0]) for v in votes])


def score(words: Words, weights: np.ndarray) -> np.ndarray:
    """Probability of each trait, one row per text."""
    text, feature, _ = features(words, (weights[:, :-1] != 0).any(axis=0))
    total = np.stack([np.bincount(text, w[feature], minlength=len(words)) + w[-1] for w in weights], axis=1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  carry: list[str] | None = None, sample: int = SAMPLE) -> DataFrame:
    """For every row the ``carry`` columns in ``row``, and in ``found`` the
    probabilities of ``noise`` and ``abuse``.

    ``labels`` has the document id and ``toxic``, 1 for abusive texts; rows with a
    null are not used. At most ``sample`` of them are. Without labelled rows
    every probability is 0.5. Null and empty texts are scored as texts without words.
    """
    chosen = (labels.where("toxic is not null").select(F.col(doc_id).alias("id"), "toxic")
              .where("id is not null").orderBy(F.xxhash64("id"), "id", "toxic").limit(sample))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id").limit(sample)
            .select("text", "toxic"))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("toxic", pa.int64())]))
        weights = train(sampled["text"].combine_chunks(), sampled["toxic"].to_numpy())
        for trait, found in zip(TRAITS, weights):
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([trait]), pa.array([used], pa.list_(pa.int64())), pa.array([found[used]], pa.list_(pa.float64()))],
                ["trait", "place", "weight"])

    # One task holds the sample, which is bounded; only the weights in use come back.
    fitted = np.zeros((len(TRAITS), (1 << BITS) + 1), dtype=np.float32)
    for row in (rows.withColumn("toxic", F.col("toxic").cast("long")).coalesce(1)
                .mapInArrow(fit, "trait string, place array<long>, weight array<double>").collect()):
        fitted[TRAITS.index(row["trait"]), row["place"]] = row["weight"]
    weights = docs.sparkSession.sparkContext.broadcast(fitted)

    def work(column: pa.Array) -> pa.StructArray:
        scores = np.concatenate([score(words, weights.value) for _, words in split_words(column, NOT_LETTER, fold=True)])
        return struct_of({trait: scores[:, k].astype(float) for k, trait in enumerate(TRAITS)}, FOUND)

    return annotate(docs, text, work, FOUND, docs.columns if carry is None else carry)


def is_clean(found: str = "found") -> Column:
    """Neither noise nor abuse is likelier than not."""
    return (F.col(f"{found}.noise") <= 0.5) & (F.col(f"{found}.abuse") <= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document and whether to keep it: doc_id, noise, abuse, keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), carry=["doc_id"])
    return scored.select("row.doc_id", "found.*", is_clean().alias("keep"))
