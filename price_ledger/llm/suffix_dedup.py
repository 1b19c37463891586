"""Removal of long passages that occur more than once, found in suffix order.

Sorting the suffixes of the whole corpus in one place does not scale, so the texts are dealt
out first.  Each string of ``SIZE`` bytes is assigned to its *anchor*, the smallest hash of the
``GRAM``-byte strings within it.  Neighbouring strings mostly share an anchor and form one
segment.  Equal strings have equal anchors, so an anchor's segments can be judged alone:

1. List every segment: its document, place, anchor and a hash of its content.
2. A segment whose content occurs twice is repeated as a whole.  Copies thus count once
   from here on, however many there are.
3. Where an anchor has different segments, one of each content is cut from its text and goes
   to a shard with the anchor's others.  The shard's suffixes are sorted by induction
   (:mod:`induced_sorting`); neighbours that share ``SIZE`` bytes are repeats.
   An anchor with more than a shard of segments (one passage in very many contexts) is not
   sorted in one place: its strings are hashed and counted over the whole cluster.
4. The repeats return to every document that holds the segment, and the bytes are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.induced_sorting import repeated_starts
from price_ledger.llm.shared import stage

#: A passage of this many bytes that starts twice is a repeat.
SIZE = 400
GRAM = 128
#: Bytes looked at together while the segments are found.
WINDOW = 1 << 16
#: Strings of one segment at most, so that a monotonous text gives many equal segments.
SEGMENT = 512
#: Bytes of segments sorted together: a sort takes about 70 times as much memory.
SHARD = 1 << 20
#: An anchor with more bytes of segments than this has its strings counted instead.
CROWDED = 4 << 20

#: A segment's place is one number: start, length, and whether its anchor occurs in it at several
#: places (then a string may repeat within the segment).
_SEGMENTS = "place long, anchor long, content long"
_START, _LENGTH, _VARIED = 4096, 2, 2
_B = 0x5851F42D4C957F2D


def _powers(base: int) -> np.ndarray:
    p = np.full(WINDOW + SIZE + 1, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class Segmenter:
    """Finds the segments of texts laid end to end."""

    def __init__(self, size: int):
        self.size, self.gram = size, min(GRAM, max(1, size // 3))
        self.up, self.down = _powers(_B), _powers(pow(_B, -1, 1 << 64))

    def _lowest(self, values: np.ndarray, width: int) -> np.ndarray:
        """Smallest of each ``width`` neighbouring values."""
        n = len(values) - width + 1
        padded = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
        from_left = np.minimum.accumulate(padded, 1).ravel()
        to_right = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
        return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])

    def find(self, data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(first string, last string, anchor, varied) of each segment, in windows."""
        lengths = np.diff(ends, prepend=0)
        fits = np.maximum(lengths - self.size + 1, 0)
        starts = np.repeat(np.tile([True, False], len(ends)), np.stack([fits, lengths - fits], 1).ravel())
        for low in range(0, max(0, len(data) - self.size + 1), WINDOW):
            part = data[low : low + WINDOW + self.size - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + 1) * self.up[: len(part)], out=sums[1:])
            hashes = (sums[self.gram :] - sums[: -self.gram]) * self.down[: len(part) - self.gram + 1]
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            hashes = (hashes ^ (hashes >> np.uint64(32))) & ~np.uint64((1 << 21) - 1)
            # The low bits hold the place: of equal hashes, the leftmost wins.
            lowest = self._lowest(hashes | np.arange(len(hashes), dtype=np.uint64), self.size - self.gram + 1)
            inside = np.flatnonzero(starts[low : low + len(lowest)])
            if not len(inside):
                continue
            lowest = lowest[inside]
            anchor = lowest >> np.uint64(21)
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(inside) > 1)])
            first = np.flatnonzero(new)
            offset = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
            first = np.flatnonzero(new | (offset % SEGMENT == 0))
            last = np.append(first[1:], len(inside)) - 1
            yield inside[first] + low, inside[last] + low, anchor[first], lowest[first] != lowest[last]


def _text(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _segments(docs: DataFrame, size: int) -> DataFrame:
    """Every segment of every text, with the text's key."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Segmenter(size)
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            texts = _text(batch.column(1))
            keys = batch.column(0).to_numpy()
            joined = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts])
            for first, last, anchor, varied in finder.find(np.frombuffer(joined, np.uint8), ends):
                row = np.searchsorted(ends, first, "right")
                begins = ends[row] - np.array([len(t) for t in texts])[row]
                content = [
                    xxhash.xxh3_64_intdigest(joined[a : b + size]) for a, b in zip(first.tolist(), last.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row]),
                        pa.array((first - begins) * _START + (last - first + size) * _LENGTH + varied),
                        pa.array(anchor.view(np.int64)),
                        pa.array(np.array(content, np.uint64).view(np.int64)),
                    ],
                    ["key", "place", "anchor", "content"],
                )

    return docs.select("key", F.encode("text", "UTF-8")).mapInArrow(find, f"key long, {_SEGMENTS}")


def _sort_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeats within segments that come in the order of their anchors."""

    def judge(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        texts = [r[2] for r in rows]
        starts = repeated_starts(texts, size)
        ends = np.cumsum([len(t) for t in texts])
        row = np.searchsorted(ends, starts, "right")
        new = np.concatenate([[True], (np.diff(starts) > size) | (np.diff(row) > 0)])[: len(starts)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        row = row[first]
        begins = (ends - np.array([len(t) for t in texts]))[row]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[r][0] for r in row], pa.int64()),
                pa.array([rows[r][1] for r in row], pa.int64()),
                pa.array((starts[first] - begins).astype(np.int32)),
                pa.array((starts[last] - begins + size).astype(np.int32)),
            ],
            ["anchor", "content", "begin", "until"],
        )

    shard, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if held >= SHARD and row[0] != shard[-1][0]:
                yield judge(shard)
                shard, held = [], 0
            shard.append(row)
            held += len(row[2])
    if shard:
        yield judge(shard)


def _cut(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """anchor, content and data of the chosen segments, cut from their texts."""
    first, length = F.expr(f"int(place div {_START}) + 1"), F.expr(f"int(place % {_START} div {_LENGTH})")
    cuts = chosen.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "content", first.alias("first"), length.alias("length"))).alias("cuts")
    )
    # All columns of docs go along, so that a later join can use the same shuffle of the texts.
    others = [c for c in docs.columns if c not in ("key", "text")]
    return (
        docs.repartition("key").join(cuts, "key")
        .select(F.explode("cuts").alias("cut"), F.encode("text", "UTF-8").alias("data"), *others)
        .withColumn("data", F.substring("data", F.col("cut.first"), F.col("cut.length")))
        .select("cut.anchor", "cut.content", "data", *others)
    )


def _counted(segments: DataFrame, size: int) -> DataFrame:
    """Repeats within segments, found by counting the hashes of all their strings."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, content, data in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            strings = [xxhash.xxh3_64_intdigest(data[i : i + size]) for i in range(len(data) - size + 1)]
            n = len(strings)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, anchor, np.int64)), pa.array(np.full(n, content, np.int64)),
                    pa.array(np.arange(n, dtype=np.int32)), pa.array(np.array(strings, np.uint64).view(np.int64)),
                ],
                ["anchor", "content", "begin", "string"],
            )

    strings = stage(
        segments.select("anchor", "content", "data").mapInArrow(hashed, "anchor long, content long, begin int, string long"),
        "strings",
    )
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1")
    runs = (
        strings.join(again, ["anchor", "string"], "left_semi")
        .groupBy("anchor", "content").agg(F.array_sort(F.collect_list("begin")).alias("all"))
    )
    # Strings that touch or overlap form one run.
    begins = F.filter("all", lambda x, i: F.coalesce(x - F.get("all", i - 1) > size, F.lit(True)))
    ends = F.filter("all", lambda x, i: F.coalesce(F.get("all", i + 1) - x > size, F.lit(True)))
    return (
        runs.select("anchor", "content", begins.alias("begin"), ends.alias("last"))
        .select("anchor", "content", F.explode(F.arrays_zip("begin", "last")).alias("run"))
        .select("anchor", "content", "run.begin", (F.col("run.last") + size).alias("until"))
    )


def repeated_spans(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Repeated byte ranges per text key: key, spans (array of begin, until; may overlap).

    ``docs`` has key and text; equal keys mean equal texts.
    """
    segments = stage(_segments(docs, size), "segments")
    varied = F.max(F.col("place") % _VARIED) == 1
    # Most anchors occur once and are done with here.
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("n"), varied.alias("varied")).where("n > 1 or varied")
    likely = stage(segments.join(anchors.select("anchor"), "anchor", "left_semi"), "likely")
    contents = stage(
        likely.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("at")),
        "contents",
    ).select("anchor", "content", "n", "at.key", "at.place")
    length = F.expr(f"int(place % {_START} div {_LENGTH})")
    # Anchors whose segments differ, or may repeat a string within themselves.
    unclear = stage(
        contents.groupBy("anchor")
        .agg(F.count("*").alias("n"), varied.alias("varied"), (F.sum(length) > CROWDED).alias("crowded"))
        .where("n > 1 or varied").select("anchor", "crowded"),
        "unclear",
    )
    sortable, crowded = unclear.where("not crowded"), unclear.where("crowded")
    shards = (
        _cut(docs, contents.join(sortable, "anchor", "left_semi"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    sorted_out = shards.mapInArrow(
        lambda batches: _sort_shards(batches, size), "anchor long, content long, begin int, until int"
    )
    whole = contents.where("n > 1").select(
        "anchor", "content", F.lit(0).alias("begin"), length.alias("until")
    )
    found = whole.unionByName(sorted_out)
    if not crowded.isEmpty():
        found = found.unionByName(_counted(_cut(docs, contents.join(crowded, "anchor", "left_semi")), size))
    repeats = found.groupBy("anchor", "content").agg(
        F.collect_list(F.struct("begin", "until")).alias("repeats")
    )
    spans = likely.join(repeats, ["anchor", "content"]).select(
        "key", F.expr(f"place div {_START}").alias("start"), F.explode("repeats").alias("r")
    )
    return spans.groupBy("key").agg(
        F.collect_list(
            F.struct((F.col("start") + F.col("r.begin")).alias("begin"), (F.col("start") + F.col("r.until")).alias("until"))
        ).alias("spans")
    )


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that equal texts of one id share; rows may repeat and ids be null."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "*")


def _merge(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, until in sorted((s["begin"], s["until"]) for s in (() if spans is None else spans)):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(until, out[-1][1]))
        else:
            out.append((begin, until))
    return out


def _n_words(data: bytes, begin: int, until: int) -> int:
    """Words that lie wholly in a range of a text; punctuation at its edges may differ."""

    def cuts_word(at: int) -> bool:
        around = data[at - 1 : at + 1] if at else b""
        return len(around) == 2 and all(c > 127 or chr(c).isalnum() for c in around)

    return len(data[begin:until].split()) - cuts_word(begin) - cuts_word(until)


def _kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removal_report(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """What remains of each text: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte covered by a string of ``size`` bytes that also starts elsewhere is removed, in
    all copies.  Null texts are empty; every input row gives one row.
    """
    keyed = with_key(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, spans = data.as_py(), _merge(found.as_py())
                removed = sum(b - a for a, b in spans)
                rows.append((doc_id, len(data), removed, len(spans), hashlib.sha256(_kept(data, spans)).hexdigest()))
            kinds = (batch.schema.field(0).type, *[pa.int64()] * 3, pa.string())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    joined = keyed.repartition("key").join(repeated_spans(keyed, size), "key", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", F.encode("text", "UTF-8"), "spans").mapInArrow(
        report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def drop_repeats(docs: DataFrame, size: int = SIZE, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and other columns stay.

    A passage is cut from ``size`` bytes on, and with ``words`` also from that many words on,
    however short they are.  Repeats that touch or overlap in a text count as one passage.
    ``n_chars``, if there, is counted anew.  A character of which bytes were cut goes whole.
    Null texts stay null.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    source = keyed.select("key", F.coalesce(F.col("row.text").cast("string"), F.lit("")).alias("text"))
    # The shortest passage of so many words has one-byte words with one space between them.
    shortest = size if words is None else min(size, max(1, 2 * words - 1))
    joined = keyed.join(repeated_spans(source, shortest), "key", "left")

    def passages(data: bytes, spans: list[dict] | None) -> list[tuple[int, int]]:
        return [(a, b) for a, b in _merge(spans) if b - a >= size or _n_words(data, a, b) >= words]

    def cut(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for data, spans in texts:
            cut = [_kept(d, passages(d, s)).decode("utf-8", "ignore") for d, s in zip(data, spans)]
            yield pd.Series(cut, dtype=object)

    cut_text = F.pandas_udf(cut, "string")
    text = F.when(
        F.col("spans").isNotNull(), cut_text(F.encode(F.coalesce("row.text", F.lit("")), "UTF-8"), "spans")
    ).otherwise(F.col("row.text"))
    return joined.select("row", text.alias("new_text")).select(
        *[
            F.col("new_text").alias(c) if c == "text"
            else F.length("new_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
            else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
        ]
    )
