"""Benchmark decontamination with spaced seeds.

A spaced seed is a mask over consecutive words: positions marked ``1`` are hashed, the
others ignored, so a copy with a changed word still shares seeds with its original.  The
seeds of the benchmark are probed by the seeds of every document.  Around each hit the two
texts are laid side by side, and the overlap counts if enough of its words are equal.

The documents are never shuffled: the benchmark travels to them in blocks of at most
``block_words`` words, one pass per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.shared import Codes

#: Each mask hashes five of seven to nine words.
MASKS = ("1101011", "11001011", "101100101")
#: Words that an overlap must span; shorter items must be there whole.
OVERLAP_WORDS = 20
#: Share of equal words in an overlap.
SIMILARITY = 0.8
#: Items with fewer words and fewer characters than these turn up by chance and take no part.
LEAST_WORDS, LEAST_LETTERS = 5, 20
#: Benchmark words sent to the executors at a time.
BLOCK_WORDS = 2_000_000

OVERLAPS = "doc_id long, item_id long, start_word long, n_words int, equal_words int, similarity double"


#: Scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_codes(text: str | None, codes: Codes) -> np.ndarray:
    """One code per word; in scripts without spaces, per character."""
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return codes.words(text)


def _seeds(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the words at ``offsets`` from each position where the mask fits."""
    n = max(0, len(codes) - int(offsets[-1]))
    value = np.zeros(n, np.uint64)
    for o in offsets:
        value = (value ^ codes[o : o + n].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


class SeedIndex:
    """Sorted seeds of one benchmark block, and the check around a hit."""

    def __init__(self, items: list[tuple[int, np.ndarray]], overlap_words: int, similarity: float):
        self.items, self.overlap, self.similarity = items, overlap_words, similarity
        spans = [np.flatnonzero(np.frombuffer(m.encode(), np.uint8) == ord("1")) for m in MASKS]
        widest = max(len(m) for m in MASKS)
        # An item shorter than the widest mask is one seed of all its words.
        short = {len(c) for _, c in items if len(c) < widest}
        self.tables = []
        for offsets, only in [(s, None) for s in spans] + [(np.arange(n), n) for n in sorted(short)]:
            parts = [
                (_seeds(c, offsets), i) for i, (_, c) in enumerate(items) if only in (None, len(c))
            ]
            seed = np.concatenate([p for p, _ in parts] or [np.zeros(0, np.uint64)])
            item = np.concatenate([np.full(len(p), i) for p, i in parts] or [np.zeros(0, int)])
            at = np.concatenate([np.arange(len(p)) for p, _ in parts] or [np.zeros(0, int)])
            order = np.argsort(seed, kind="stable")
            # A fixed-size bit table turns nearly all words away before the binary search.
            maybe = np.zeros(1 << 22, bool)
            maybe[seed >> np.uint64(42)] = True
            self.tables.append((offsets, maybe, seed[order], item[order], at[order]))

    def overlaps(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, first word, words, equal words): the best overlap with each item."""
        lines: set[tuple[int, int]] = set()
        for offsets, maybe, seed, item, at in self.tables:
            own = _seeds(codes, offsets)
            hit = np.flatnonzero(maybe[own >> np.uint64(42)])
            left, right = np.searchsorted(seed, own[hit]), np.searchsorted(seed, own[hit], "right")
            for p, a, b in zip(hit[left < right], left[left < right], right[left < right]):
                lines.update(zip(item[a:b].tolist(), (p - at[a:b]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for i, shift in sorted(lines):
            words = self.items[i][1]
            a, b = max(0, -shift), min(len(words), len(codes) - shift)
            need = min(self.overlap, len(words))
            if b - a < need:
                continue
            equal = np.concatenate([[0], np.cumsum(words[a:b] == codes[a + shift : b + shift])])
            good = equal[need:] - equal[:-need] >= self.similarity * need
            if good.any():
                first, last = np.flatnonzero(good)[[0, -1]]
                found = (int(equal[last + need] - equal[first]), int(last + need - first), int(a + shift + first))
                if i not in best or found[0] > best[i][0]:
                    best[i] = found
        for i, (equal_words, n, start) in best.items():
            yield i, start, n, equal_words


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Benchmark items as word codes, in blocks of at most ``block_words`` words (or one item)."""
    codes, block, held = Codes(), [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for item_id, text in rows.toLocalIterator():
        words = word_codes(text, codes)
        if not len(words) or item_id is None or len(words) < LEAST_WORDS and len((text or "").strip()) < LEAST_LETTERS:
            continue
        if block and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((item_id, words))
        held += len(words)
    if block:
        yield block


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap_words: int = OVERLAP_WORDS,
    similarity: float = SIMILARITY,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document and benchmark item whose texts overlap.

    An overlap spans at least ``overlap_words`` words (the whole item, if it is shorter) of
    which the share ``similarity`` is equal, ignoring case and punctuation.  Null and empty
    texts overlap nothing.  Benchmark items without an id take no part, nor do those of fewer than
    ``LEAST_WORDS`` words and ``LEAST_LETTERS`` characters.  Repeated documents are reported each; a repeated item id, each item.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], OVERLAPS)
    names = [f.name for f in out.schema]
    for block in _blocks(benchmark, block_words):
        sent = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index, codes = SeedIndex(sent.value, overlap_words, similarity), Codes()
            for batch in batches:
                rows = [
                    (doc_id, index.items[i][0], start, n, equal, equal / n)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for i, start, n, equal in index.overlaps(word_codes(text.as_py(), codes))
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        out = out.unionByName(own.mapInArrow(find, OVERLAPS))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text overlaps no benchmark item.

    Rows with a null text stay.
    """
    for block in _blocks(benchmark, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index, codes = SeedIndex(sent.value, OVERLAP_WORDS, SIMILARITY), Codes()
            for batch in batches:
                clean = [not any(index.overlaps(word_codes(t.as_py(), codes))) for t in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
