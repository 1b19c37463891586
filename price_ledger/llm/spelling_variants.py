"""Grouping of words that differ by one letter.

Two words are near if one inserted, deleted or replaced character turns one into the other: then
the prefix and the suffix that they share reach the length of the longer one less one.  Either
of the two is at least half as long, so only words that share half their characters are compared.
They are laid out as matrices of characters, block against block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.shared import stage

#: Words consist of Latin letters up to U+00FF; the rest lies between them.
BETWEEN = r"[^A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A form is so many times as frequent as its variant.
RATIO = 10
#: Words of one half that are compared in one task; more are cut into blocks.
BLOCK = 1024


def corpus_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """word and n, how often it occurs in all ``text``; only A-Z are lower-cased."""
    lowered = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    long_ones = F.filter(F.split(lowered, BETWEEN), lambda w: F.length(w) >= min_length)
    return docs.select(F.explode(long_ones).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _matrix(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """One row of characters per word, padded with zeros."""
    padded = "".join(w.rjust(width, "\0") if at_end else w.ljust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def shared_length(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many leading characters each row shares with each column."""
    same = np.ones((len(rows), len(columns)), bool)
    length = np.zeros(same.shape, np.uint16)
    for a, b in zip(rows.T, columns.T):
        same &= (a[:, None] == b) & (a[:, None] > 0)
        length += same
    return length


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a group, how many near words the group holds, and the most frequent of them."""
    for batch in batches:
        out: list[tuple[str, int, str, int]] = []
        for width, by_suffix, diagonal, group in zip(*(c.to_pylist() for c in batch.columns)):
            group.sort(key=lambda w: (-w["n"], w["word"]))  # the first near word is the best one
            words = [w["word"] for w in group]
            size, own = np.array([len(w) for w in words]), np.array([w["own"] for w in group])
            prefix = shared_length(*[_matrix(words, width, False)] * 2)
            suffix = shared_length(*[_matrix(words, width, True)[:, ::-1]] * 2)
            near = (prefix + suffix >= width - 1) & (np.maximum.outer(size, size) == width)
            near &= ~np.eye(len(words), dtype=bool)
            if by_suffix:  # words that share the first half too were compared there
                near &= prefix < width // 2
            if not diagonal:
                near &= own[:, None] != own
            for row in np.flatnonzero(near.any(1)).tolist():
                best = group[int(near[row].argmax())]
                out.append((words[row], int(near[row].sum()), best["word"], best["n"]))
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "near", "near_n"]
        )


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and of its near words the most frequent (near, near_n), for ``words`` (word, n).

    Equally frequent ones go by code point.  Words must differ and have two characters at least.
    """
    # A word is compared with words of its own length and one more or less.
    widths = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("width")
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("by_suffix")
    half = F.expr("int(width div 2)")
    keyed = words.select("word", "n", widths).select("*", sides).select(
        "*", F.when(F.col("by_suffix"), F.right("word", half)).otherwise(F.left("word", half)).alias("half")
    )
    key = ["width", "by_suffix", "half"]
    sizes = keyed.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int").alias("own")
    tiles = (
        keyed.join(sizes, key)
        .select(*key, "word", "n", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy(*key, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list(F.struct("word", "n", "own")).alias("words"))
    )
    found = tiles.select("width", "by_suffix", F.expr("x = y").alias("diagonal"), "words").mapInArrow(
        _compare, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n")
    )


def follow(links: DataFrame) -> DataFrame:
    """word and root: where the ``links`` (word, form) lead from each word.  They form no circle."""
    roots = stage(links.select("word", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the way gone
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(ahead, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of ``words`` (word, n) of ``min_count`` at least.

    A word's form is its most frequent near word, if that is ``ratio`` times as frequent; its root
    is where the forms lead.  Words without a form are their own root.
    """
    words = stage(words.where(F.col("n") >= min_count), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = stage(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "judged",
    )
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
