"""Token ids in length-delimited binary record files, with an index for shuffled reads.

A file starts with ``TOKENREC`` and one byte: the bytes per token id (2 or 4).  Each record
follows as: payload length (8 bytes), masked checksum of these 8 bytes (4), payload (the ids),
masked checksum of the payload (4); all little-endian.  A checksum is CRC-32, rotated right
by 15 bits plus a constant, so that a checksum stored in the data does not cancel itself.

The index is a Parquet table with the file, offset and length of every record.  Only files
named by the committed index count: a file that a lost task left behind is never read.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from price_ledger.llm.shared import file_system, new_folder

MAGIC = b"TOKENREC"
#: Distinct words whose ids a Python worker keeps at a time, and the characters of the longest.
CACHED_WORDS = 1_000_000
KEPT_LENGTH = 40
#: Texts tokenized at a time.
TEXTS = 8192

_INDEX = "file string, row long, doc_id long, offset long, length long, tokens_before long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(record: bytes) -> bytes:
    """Payload of one record; raises ValueError if it is damaged."""
    length, crc = record[:8], struct.unpack("<I", record[8:12])[0]
    payload = record[12:-4]
    if masked(length) != crc or struct.unpack("<Q", length)[0] != len(payload):
        raise ValueError("damaged record length")
    if masked(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record payload")
    return payload


class WordTokenizer:
    """Ids of whole texts, with each distinct word tokenized once.

    The byte-level split always cuts before white space that follows a visible character, and
    between a letter or digit and the punctuation after it.  So a text may be cut there, and
    the ids of its words are the ids of the text.  A text is cut only where its bytes leave no
    doubt; what lies between two cuts is a word here, however long.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # one character to a byte

    def _joined(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Tokenize many words as one text and cut its ids where the words end."""
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, self.kind)
            ends = np.cumsum([len(w.encode()) for w in part])
            cuts = ((np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1) * self.kind.itemsize).tolist()
            data = ids.tobytes()
            yield from ((w, data[a:b]) for w, a, b in zip(part, [0, *cuts], cuts))

    def _alone(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        code = "H" if self.kind.itemsize == 2 else "I"
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            yield from ((w, array(code, x.ids).tobytes()) for w, x in zip(part, found))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that aren't known yet."""
        joined = [w for w in words if w[0] == " " and not w[-1].isspace()]
        ids = dict(self._joined(joined))
        ids.update(self._alone([w for w in words if w not in ids]))
        return ids

    def _keep(self, ids: Iterable[tuple[str, bytes]]) -> None:
        self.known.update((w, x) for w, x in islice(ids, CACHED_WORDS) if len(w) <= KEPT_LENGTH)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text, as bytes.  Null texts are empty."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return [b""] * len(texts)
        starts = _word_starts(np.frombuffer(data, np.uint8)[: ends[-1]], ends)
        bounds = np.append(starts, ends[-1])
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), data).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        new = self._learn([w for w, x in zip(distinct, ids) if x is None])
        ids = [new[w] if x is None else x for w, x in zip(distinct, ids)]
        if len(self.known) + len(new) <= CACHED_WORDS:
            self._keep(new.items())
        else:  # start again from the words of these texts
            self.known.clear()
            self._keep(zip(distinct, ids))
        _, offsets, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, ends)].tolist()
        data = memoryview(data)
        return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker: its later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def _bytes(*groups: Iterable[int]) -> np.ndarray:
    """Which of the 256 bytes are in ``groups``."""
    return np.isin(np.arange(256), [*chain(*groups)])


_SPACE = _bytes(b" \t\n\r")
_STOP = _bytes(b",.")
_ALNUM = _bytes(string.ascii_letters.encode(), string.digits.encode())
_VISIBLE = _bytes(range(0x21, 0x7F))
#: First bytes of two-byte characters: none from C3 on is white space, and C4, C5, D0 and D1 have letters only.
_TWO_BYTES = _bytes(range(0xC3, 0xE0))
_LETTERS = _bytes([0xC4, 0xC5, 0xD0, 0xD1])
#: C3 has letters too, but for the signs of multiplication and division, which end with these.
_SIGNS = _bytes([0x97, 0xB7])


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 ``data`` of texts that lie between ``ends``."""
    at = np.flatnonzero((_SPACE | _STOP)[data])
    at = at[at >= ends[0] + 2]
    one, two = data[at - 1], data[at - 2]
    wide = one >= 0x80
    visible = np.where(wide, _TWO_BYTES[two], _VISIBLE[one])
    letter = np.where(wide, _LETTERS[two] | (two == 0xC3) & ~_SIGNS[one], _ALNUM[one])
    at = at[np.where(_SPACE[data[at]], visible, letter)]
    starts = np.zeros(len(data), bool)
    starts[at] = True
    starts[ends[:-1][np.diff(ends) > 0]] = True
    return np.flatnonzero(starts)


def write_token_records(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> str:
    """Write the ids of every text, each with ``end_id`` after it, in ascending doc_id order.

    Returns the path of the index.  Null texts are empty: their record holds the end id only.
    """
    folder = new_folder(docs.sparkSession, "token-records")
    fs, plain = file_system(folder)
    fs.create_dir(f"{plain}/data", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, name = _tokenizer(tokenizer_path), f"data/{uuid.uuid4().hex}.rec"
        end = np.array([end_id], tokenizer.kind).tobytes()
        fs, plain = file_system(folder)
        row, tokens, at, out = 0, 0, len(MAGIC) + 1, None
        try:
            for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
                if out is None:
                    out = fs.open_output_stream(f"{plain}/{name}")
                    out.write(MAGIC + bytes([tokenizer.kind.itemsize]))
                index = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                    record = frame(ids + end)
                    out.write(record)
                    index.append((name, row, doc_id, at, len(record), tokens))
                    row, at = row + 1, at + len(record)
                    tokens += len(ids) // tokenizer.kind.itemsize + 1
                columns = zip(*index)
                kinds = (pa.string(), *[pa.int64()] * 5)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["file", "row", "doc_id", "offset", "length", "tokens_before"],
                )
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return f"{folder}/index"


def read_token_records(spark: SparkSession, index: str) -> DataFrame:
    """Read every record through the index and verify it.

    Returns doc_id, start (ids of all earlier documents), n_tokens and ids_crc32 (CRC-32 of the
    ids as unsigned 32-bit little-endian numbers).
    """
    folder = index.rpartition("/")[0]
    rows = spark.read.schema(_INDEX).parquet(index)
    # One row per file: where its first id stands among all ids.
    last = F.max_by(F.struct("tokens_before", "length"), "row")
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), last.alias("last"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = file_system(folder)
        name, data, kind = None, None, None
        for batch in batches:
            out = []
            for file, doc_id, offset, length, before in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, data = file, fs.open_input_file(f"{plain}/{file}")
                    head = data.read(len(MAGIC) + 1)
                    if head[:-1] != MAGIC:
                        raise ValueError(f"{file} is no token record file")
                    kind = np.dtype(f"<u{head[-1]}")
                data.seek(offset)
                ids = np.frombuffer(unframe(data.read(length)), kind)
                out.append((file, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            kinds = (pa.string(), *[pa.int64()] * 4)
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["file", "doc_id", "tokens_before", "n_tokens", "ids_crc32"],
            )

    width = _id_bytes(files, folder)
    held = F.col("last.tokens_before") + F.expr(f"(last.length - 16) div {width}")
    before = F.coalesce(F.sum(held).over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    base = files.select("file", before.alias("base"))
    read = rows.select("file", "doc_id", "offset", "length", "tokens_before").mapInArrow(
        tokens, "file string, doc_id long, tokens_before long, n_tokens long, ids_crc32 long"
    )
    return read.join(base, "file").select(
        "doc_id", (F.col("base") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32"
    )


def _id_bytes(files: DataFrame, folder: str) -> int:
    """Bytes per id, as the first file states; all files of a folder share it."""
    row = files.select("file").first()
    if row is None:
        return 2
    fs, plain = file_system(folder)
    with fs.open_input_file(f"{plain}/{row[0]}") as data:
        return data.read(len(MAGIC) + 1)[-1]
