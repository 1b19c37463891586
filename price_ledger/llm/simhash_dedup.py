"""Near-duplicates by SimHash, found with Golay codes.

Two 64-bit fingerprints that differ in at most three bits agree in one of four 16-bit
segments.  The other 48 bits, cut in two halves, hold the errors, and one half has at most
one.  23 bits of a half are decoded with the perfect Golay code: the keys of a word are the
codewords within four bits, one or six of them, and words that differ in up to two bits share
a key.  So (equal segment, codeword of a half) brings every pair together; the distance is
then checked on the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.components import components
from price_ledger.llm.shared import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted together.
BATCH = 1 << 14
#: Fingerprints of one key that are compared in one task; larger keys are cut into blocks.
BLOCK = 1024
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    n = max(1, len(words) - shingle_words + 1)
    begins, untils = edges[:n].tolist(), (edges[-n:] - 1).tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for i in range(0, n, BATCH):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(begins[i : i + BATCH], untils[i : i + BATCH])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed long) of every whole text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(find, f"doc_id {kind}, bits long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome: 23-bit words modulo the generator."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


def _error_patterns() -> np.ndarray:
    """Per syndrome, the errors of at most four bits that lead to a codeword (-1: none left)."""
    errors = np.array([sum(1 << b for b in c) for n in range(5) for c in combinations(range(23), n)])
    table, used = np.full((2048, 6), -1), np.zeros(2048, int)
    for error, syndrome in zip(errors.tolist(), _remainder(errors).tolist()):
        table[syndrome, used[syndrome]] = error
        used[syndrome] += 1
    return table


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, bits): up to 48 keys for each fingerprint."""
    patterns = _error_patterns()
    for batch in (b.slice(i, 8192) for b in batches for i in range(0, b.num_rows, 8192)):
        bits = batch.column(0).to_numpy().view(np.uint64)
        parts = [(bits >> np.uint64(16 * s)) & np.uint64(0xFFFF) for s in range(4)]
        for segment in range(4):
            a, b, c = (parts[s] for s in range(4) if s != segment)
            rest = a | b << np.uint64(16) | c << np.uint64(32)
            for half in range(2):
                word = ((rest >> np.uint64(24 * half)) & np.uint64(0x7FFFFF)).astype(np.int64)
                errors = patterns[_remainder(word)]
                row, at = np.nonzero(errors >= 0)
                code = (word[row] ^ errors[row, at]) >> 11  # the data bits name the codeword
                key = ((segment * 2 + half) << 28) | parts[segment][row].astype(np.int64) << 12 | code
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits[row].view(np.int64))], ["key", "bits"])


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Within each row's fingerprints, link every one to the smallest it is connected with."""
    for batch in batches:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group in batch.column(0):
            bits = np.unique(group.values.to_numpy())
            own = bits.view(np.uint64)
            near = np.stack([np.bitwise_count(own ^ x) <= max_bits for x in own])
            label = np.arange(len(bits))
            while True:
                new = np.array([label[n].min() for n in near])
                new = new[new]
                if (new == label).all():
                    break
                label = new
            moved = label != np.arange(len(bits))
            a.append(bits[moved])
            b.append(bits[label[moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` (3 at most) of each other.

    Links that others imply are left out, so a group of near copies gives no square of rows.
    A key with many fingerprints is cut into blocks and each two blocks are compared.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find differences of up to 3 bits")
    keyed = distinct.select("bits").mapInArrow(_keys, "key long, bits long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    groups = (
        keyed.join(sizes, "key")
        .select("key", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list("bits").alias("bits"))
        .where(F.size("bits") > 1)
    )
    return groups.select("bits").mapInArrow(lambda b: _link(b, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links.  Texts that are null or have no
    words share the fingerprint 0 and are linked like any others.  Rows without a doc_id are
    linked too, but lend no id.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    groups = components(near_links(distinct, max_bits))
    labelled = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = labelled.join(smallest, "component").select("bits", "component_id")
    return marked.join(ids, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the documents linked to one of smaller doc_id; columns stay as they are.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
