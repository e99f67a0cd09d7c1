"""Count the tokens of every document under a unigram vocabulary.

A text is cut at white space into pre-tokens, each taken with a leading word
mark. A pre-token's tokens are those of its most probable segmentation into
pieces; of equally probable ones, that with fewer tokens.

The best segmentation up to a position depends on the characters before it
alone. The distinct pre-tokens of a batch therefore go into a trie, and walking
it depth first computes the forward score of every shared prefix once. At the
node where a pre-token ends, its count is kept.

A vocabulary file lists its pieces by rank, without probabilities. These are estimated
on the documents themselves, as each piece's share in the vocabulary's own encoding of
all their words.
"""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cellarmatch.llm.rows import annotate, struct_of
from cellarmatch.sources.tables import read_table

WORD_MARK = "▁"
KNOWN_WORDS = 800_000  # counts remembered per Python worker; about 130 bytes each
FOUND = StructType().add("n_words", LongType()).add("n_tokens", LongType())


class Unigram:
    """Pieces with log-probabilities. A character in no piece is spelled as bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 1  # per byte

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of tokens of each distinct word."""
        found: dict[str, int] = {}
        # Sorted words are the trie in depth-first order: the path to a word keeps
        # the nodes that it shares with the word before.
        path, best = "", [(0.0, 0)]  # best[i]: score and minus the tokens of path[:i]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                score, tokens = best[end - 1]
                top = (score + size * self.unknown, tokens - size)
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[start:end])
                    if piece is not None:
                        score, tokens = best[start]
                        top = max(top, (score + piece, tokens - 1))
                best.append(top)
            path = word
            found[word] = -best[-1][1]
        return found


@cache
def load_encoder(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _tally(df: DataFrame, count: Callable[[pa.RecordBatch], Counter[str]]) -> DataFrame:
    """``key, n``: the sums of what ``count`` finds in the batches of ``df``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["key", "n"])

    return df.mapInArrow(run, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))


def fit_unigram(docs: DataFrame, path: str, text: str = "text") -> Unigram:
    """The pieces of the sentencepiece model in ``path`` with their probabilities in ``docs``.

    Each distinct word is encoded once. Only counts of pieces reach the driver, at most
    one for each piece of the vocabulary. A piece that no word needs counts as half a use.
    """

    def words(batch: pa.RecordBatch) -> Counter[str]:
        return Counter(word for value in batch.column(0) for word in (value.as_py() or "").split())

    def pieces(batch: pa.RecordBatch) -> Counter[str]:
        found: Counter[str] = Counter()
        encoded = load_encoder(path).encode(batch.column("key").to_pylist(), out_type=str, num_threads=1)
        for used, n in zip(encoded, batch.column("n").to_pylist()):
            for piece in used:
                found[piece] += n
        return found

    model = load_encoder(path)
    listed = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    used = dict(_tally(_tally(docs.select(F.col(text)), words), pieces).collect())
    uses = {piece: used.get(piece, 0.5) for piece in listed}
    total = math.log(sum(uses.values()))
    return Unigram({piece: math.log(n) - total for piece, n in uses.items()})


@lru_cache(maxsize=1)
def _known(run: str) -> dict[str, int]:
    return {}


def count_tokens(docs: DataFrame, model: Unigram, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """For every row the ``carry`` columns in ``row``, and the number of words and
    tokens in ``found``. Null and empty texts have none. Repeated rows count alike."""
    shared, run = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def work(texts: pa.Array) -> pa.StructArray:
        known = _known(run)
        if len(known) > KNOWN_WORDS:
            known.clear()
        split = [(t or "").split() for t in texts.to_pylist()]
        new = {w for words in split for w in words if w not in known}
        known.update((w[1:], n) for w, n in shared.value.counts(WORD_MARK + w for w in new).items())
        return struct_of({"n_words": [len(words) for words in split],
                          "n_tokens": [sum(map(known.__getitem__, words)) for words in split]}, FOUND)

    return annotate(docs, text, work, FOUND, docs.columns if carry is None else carry)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document: doc_id, n_words, n_tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_unigram(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(docs, model, carry=["doc_id"]).select("row.doc_id", "found.*")
