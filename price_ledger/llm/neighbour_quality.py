"""Quality by the vote of the nearest labelled texts in a latent-semantic space.

A text is counted by the shapes of its words: which kinds of characters follow each other,
whether a word repeats the one before, and which shapes stand side by side.  That holds for any
language.  The labelled sample's counts, weighted by how rare they are, give the latent
space (a truncated singular value decomposition).  Every text is projected into it, and its
cosine similarity with every labelled text is computed exactly, in blocks.  The nearest
labelled texts vote, weighted by similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.shared import Codes
from price_ledger.llm.toxicity import held_out

#: Labelled texts in the space at most (those of smallest id hash).
SAMPLE = 8_000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Buckets of word shapes; pairs of neighbouring shapes have as many again.
SHAPES = 512
#: Characters of a token that are looked at as one.
PIECE = 64
#: Texts compared with the labelled ones at a time.
BLOCK = 256

_LOWER, _UPPER, _DIGIT = re.compile(r"[^\W\d_A-ZÀ-Þ]+"), re.compile(r"[A-ZÀ-Þ]+"), re.compile(r"\d+")
_RUN = re.compile(r"(.)\1+")


def _shape(token: str) -> int:
    """Bucket of a token's shape: ``Word,`` and ``The,`` are both ``Aa,``."""
    shape = _DIGIT.sub("0", _UPPER.sub("A", _LOWER.sub("a", token)))
    return zlib.crc32(_RUN.sub(r"\1", shape).encode()) % SHAPES


def _tokens(text: str) -> list[str]:
    """What white space parts; longer tokens, as in scripts without spaces, in pieces."""
    tokens = text.split()
    if max(map(len, tokens), default=0) > PIECE:
        tokens = [t[i : i + PIECE] for t in tokens for i in range(0, len(t), PIECE)]
    return tokens


class Counter:
    """Counts of one text: shapes, pairs of shapes, repeated words, length and lines."""

    SIZE = 2 * SHAPES + 4

    def __init__(self):
        # One number holds the token's own hash and its shape.
        self.codes = Codes(lambda t: (zlib.crc32(t.lower().encode("utf-8", "replace")) << 10) | _shape(t))

    def count(self, text: str | None) -> np.ndarray:
        tokens = _tokens(text or "")
        codes = np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))
        out = np.zeros(self.SIZE, np.float32)
        if not len(codes):
            out[-1] = 1
            return out
        shape, word = codes & 1023, codes >> 10
        pair = (shape[1:] * 31 + shape[:-1] * 17) % SHAPES
        out[:SHAPES] = np.bincount(shape, minlength=SHAPES)
        out[SHAPES : 2 * SHAPES] = np.bincount(pair, minlength=SHAPES)
        out[-4] = (word[1:] == word[:-1]).sum()
        out[-3] = len(codes) - len(np.unique(word))
        out[-2] = text.count("\n")
        return np.sqrt(out / len(codes))


def _sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and labels of at most ``limit`` labelled texts."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "quality").limit(limit)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            counts = [counter.count(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column(1)], ["counts", "quality"])

    table = rows.select("text", "quality").mapInArrow(count, "counts binary, quality int").toArrow()
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(-1, Counter.SIZE)
    return counts, table["quality"].to_numpy()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, quality: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Projection into the latent space, the labelled texts' vectors and their labels."""
    if not len(counts):
        return np.zeros((Counter.SIZE, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    rare = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    weighted = counts * rare
    values, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    space = (rare[:, None] * vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return space, _unit(counts @ space), quality.astype(np.float32)


def vote(counts: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of good labels among the nearest labelled texts, weighted by similarity."""
    space, vectors, quality = model
    if not len(vectors):
        return np.full(len(counts), 0.5)
    near = _unit(counts @ space) @ vectors.T
    k = min(NEIGHBOURS, len(vectors))
    at = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # Similarities lie close to 1; the distance tells neighbours apart.
    weight = 1 / (1.001 - np.clip(np.take_along_axis(near, at, 1).astype(np.float64), 0, 1))
    return np.clip((weight * quality[at]).sum(1) / weight.sum(1), 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ``threshold``) of every whole text.

    ``labels`` has doc_id and quality (0, 1 or null).  Null and empty texts are alike and get the
    vote of the texts nearest to an empty one.  Without labels every score is 0.5.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit(*_sample(docs, labels, sample)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            scores = vote(np.stack([counter.count(t.as_py()) for t in batch.column(1)]), sent.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
