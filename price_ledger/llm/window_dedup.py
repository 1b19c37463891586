"""Removal of word passages that an earlier document already holds.

A window is a fixed number of consecutive words.  Every window of every text is hashed as
Rabin and Karp do, and a window that also starts in a document of smaller id is removed.
Windows are as many as words, so they are counted in two steps, the first of which most of
them don't survive:

1. The *anchor* of a window is the smallest hash of the half windows within it.  Neighbouring
   windows mostly share theirs, and equal windows always do.  Only windows whose anchor occurs
   in another document can repeat.
2. Those windows are counted by their own hashes.

A hash that very many documents hold never meets in one task as often as it occurs: the
documents of one chunk settle it among themselves and send one row for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_ledger.llm.shared import Codes

WORDS = 50
#: Words of the documents that are looked at together.
CHUNK = 1 << 20
_BASE = 0x5851F42D4C957F2D
_ROWS = "key long, doc_id long, code long"


def word_codes() -> Codes:
    """A code for each word as it stands, of the words between ASCII white space."""
    return Codes(lambda word: xxhash.xxh64_intdigest(word) >> 1)


def rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each ``size`` neighbouring codes, joined from hashes of shorter runs."""
    codes = codes.view(np.uint64)
    part, width, out, have = codes, 1, None, 0
    while True:
        n = max(0, len(codes) - have - width + 1)
        if size & width:
            shift = np.uint64(pow(_BASE, width, 1 << 64))
            out = part[:n] if out is None else out[:n] * shift + part[have : have + n]
            have += width
        if have == size:
            return out
        shift = np.uint64(pow(_BASE, width, 1 << 64))
        n = max(0, len(part) - width)
        part, width = part[:n] * shift + part[width:], 2 * width


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _inside(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start in texts laid end to end, and the text of each."""
    fits = np.maximum(lengths - size + 1, 0)
    starts = np.repeat(np.tile([True, False], len(lengths)), np.stack([fits, lengths - fits], 1).ravel())
    return np.flatnonzero(starts), np.repeat(np.arange(len(lengths)), fits)


def _anchors(codes: np.ndarray, size: int) -> np.ndarray:
    half = (size + 1) // 2
    return lowest(rolling(codes, half), size - half + 1)


def _chunks(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows, their words' codes laid end to end and their lengths, about ``CHUNK`` words at a time."""
    rows, words, held = [], [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append(row)
            words.append(codes.of(row[1].as_py()))
            held += len(words[-1])
            if held >= CHUNK:
                yield rows, np.concatenate(words), np.array([len(w) for w in words])
                rows, words, held = [], [], 0
    if rows:
        yield rows, np.concatenate(words), np.array([len(w) for w in words])


def _settle(doc_ids: np.ndarray, codes: np.ndarray, all_of_them: bool) -> pa.RecordBatch:
    """What a chunk sends of its (document, code) pairs.

    For each code one row stands for the chunk: its smallest document, under the code as key.
    The larger documents, and with ``all_of_them`` the smallest too, are known to share the code.
    Their rows carry it beside a key of their own, so that they spread over the tasks.
    """
    order = np.lexsort((doc_ids, codes))
    doc_ids, codes = doc_ids[order], codes[order].view(np.int64)
    new_code = np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)]
    new = new_code | np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]])[: len(codes)]
    doc_ids, codes, new_code = doc_ids[new], codes[new], new_code[new]
    known = ~new_code
    if all_of_them:
        known |= np.append(known, False)[1:]
    own_keys = codes[known] ^ (doc_ids[known] * np.int64(0x9E3779B97F4A7C1))
    n = int(new_code.sum())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([codes[new_code], own_keys])),
            pa.array(np.concatenate([doc_ids[new_code], doc_ids[known]])),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(codes[known])]),
        ],
        ["key", "doc_id", "code"],
    )


def _per_document(rows: DataFrame, shared: Column) -> DataFrame:
    """doc_id and the codes that it shares, by the ``_first`` and ``_last`` document of each."""
    same = Window.partitionBy("key")
    open_id = F.when(F.col("code").isNull(), F.col("doc_id"))
    return (
        rows.select("*", F.min(open_id).over(same).alias("_first"), F.max(open_id).over(same).alias("_last"))
        .where(F.col("code").isNotNull() | shared)
        .groupBy("doc_id").agg(F.collect_set(F.coalesce("code", "key")).alias("codes"))
    )


def earlier_windows(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Per doc_id, the hashes (``codes``) of its windows that also start in a smaller doc_id.

    ``docs`` has doc_id and data (the text's bytes).
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_codes()
        for rows, codes, lengths in _chunks(batches, known):
            at, row = _inside(lengths, size)
            if len(at):
                anchor = _anchors(codes, size)[at]
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
                ids = np.array([r[0].as_py() for r in rows], np.int64)
                yield _settle(ids[row[new]], anchor[new], all_of_them=True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_codes()
        for rows, codes, lengths in _chunks(batches, known):
            at, row = _inside(lengths, size)
            anchor, window = _anchors(codes, size)[at].view(np.int64), rolling(codes, size)[at]
            edges = np.searchsorted(row, np.arange(len(rows) + 1))
            likely = np.zeros(len(at), bool)
            for (_, _, shared), a, b in zip(rows, edges, edges[1:]):
                likely[a:b] = np.isin(anchor[a:b], shared.values.to_numpy())
            ids = np.array([r[0].as_py() for r in rows], np.int64)
            yield _settle(ids[row[likely]], window[likely], all_of_them=False)

    found = _per_document(docs.mapInArrow(anchors, _ROWS), F.col("_first") < F.col("_last"))
    likely = docs.join(found, "doc_id").select("doc_id", "data", "codes")
    return _per_document(likely.mapInArrow(windows, _ROWS), F.col("doc_id") > F.col("_first"))


def drop_earlier_windows(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Each document without the words that windows of documents with smaller ids cover.

    Returns doc_id, text (the kept words with one space between them), n_words (of the input)
    and spans (the removed runs of words: begin, until; none touch).  Every input row gives one
    row.  Null texts have no words.  Rows that share a doc_id are one document: they don't repeat
    each other.  Rows without a doc_id stay whole, and nothing is removed for their sake.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    named = texts.where("doc_id is not null")
    nameless = texts.where("doc_id is null").withColumn("codes", F.lit(None).cast("array<long>"))
    found = named.join(earlier_windows(named, size), "doc_id", "left").select("doc_id", "data", "codes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_codes()
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            kept, n_words, spans = [], [], []
            for data, codes in zip(batch.column(1), batch.column(2)):
                words, removed = (data.as_py() or b"").split(), []
                if codes.is_valid:
                    window = rolling(known.of(data.as_py()), size).view(np.int64)
                    starts = np.flatnonzero(np.isin(window, codes.values.to_numpy()))
                    first = np.flatnonzero(np.diff(starts, prepend=-size - 1) > size)
                    last = np.append(first[1:], len(starts)) - 1
                    removed = list(zip(starts[first].tolist(), (starts[last] + size).tolist()))
                edges = [0, *(x for s in removed for x in s), len(words)]
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]))
                n_words.append(len(words))
                spans.append([{"begin": a, "until": b} for a, b in removed])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("until", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(spans, kind)],
                ["doc_id", "text", "n_words", "spans"],
            )

    return found.unionByName(nameless).mapInArrow(
        cut, "doc_id long, text string, n_words long, spans array<struct<begin:long,until:long>>"
    )
