"""Toxicity classifier that does not hold neutral mentions of groups against a text.

A logistic regression over the words of a text is fitted to labelled texts.  It sees which words
occur, which stems (first letters), and which stems occur in several words.
For every labelled text that names a group, a counterfactual is made in which the group is
swapped for another of the same kind, and the difference of the two scores is penalised.  So
the weights of group names move together and carry no judgement of their own.  Group names have
no stems, so nothing of them escapes the penalty.

Only words that tell the classes apart beyond chance get a weight, and small weights are
shrunk to zero: a long text is not toxic for its many rare words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_ledger.llm.shared import NOT_WORD, Codes, word_code

#: Labelled texts that the classifier is fitted on at most (those of smallest id hash).
SAMPLE = 10_000
#: Words that get a weight.
FEATURES = 2_000
#: Least texts of a word, and least z-score of its share among toxic and other texts.
LEAST_TEXTS, LEAST_Z = 5, 5.0
#: Weight of the penalty on score changes between counterfactuals.
FAIRNESS = 10.0
#: Letters of a stem.
STEM = 6
SHRINK = 1e-4
STEPS = 300
#: Group names; those of one line are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "latino", "hispanic", "indigenous", "african", "european"),
    ("mexican", "american", "chinese", "indian", "arab", "french", "german", "spanish"),
    ("immigrant", "refugee", "native", "foreigner"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("deaf", "blind", "disabled", "autistic"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("femmes", "hommes"), ("femme", "homme"), ("frauen", "männer"),
)

_NAMES = frozenset(name for line in IDENTITY_TERMS for name in line)
#: Set apart the codes of stems, and of stems that occur in several words.
_STEM, _SEVERAL = 0x2545F4914F6CDD1C, 0x369DEA0F31A53F84


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def _word_and_stem(token: str) -> tuple[int, int]:
    """Codes of a token's word and stem; 0 for no word, or for one too short or that names a group."""
    word = NOT_WORD.sub("", token.lower())
    has_stem = len(word) >= STEM and word not in _NAMES
    return word_code(word), (word_code(word[:STEM]) ^ _STEM if has_stem else 0)


def _features(text: str | None, cache: Codes) -> np.ndarray:
    """Codes of the distinct words, stems, and stems of several words in a whole text."""
    pairs = set(map(cache.__getitem__, set((text or "").split()))) - {(0, 0)}
    stems = Counter(s for _, s in pairs if s)
    found = {w for w, _ in pairs} | stems.keys() | {s ^ _SEVERAL for s, n in stems.items() if n > 1}
    return np.fromiter(found, np.int64, len(found))


def _swaps(terms) -> dict[int, int]:
    """Each group name's code and that of the next name of its line."""
    return {word_code(a): word_code(b) for line in terms for a, b in zip(line, line[1:] + line[:1])}


def _times(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights[columns], n)


def fit(texts: list[np.ndarray], toxic: np.ndarray, terms=IDENTITY_TERMS, fairness: float = FAIRNESS):
    """Sorted word codes, their weights and the bias, from distinct word codes per text."""
    n, swaps = len(texts), _swaps(terms)
    if not n:
        return np.zeros(1, np.int64), np.zeros(1), 0.0
    y = toxic.astype(float)
    # Memory: the codes of all texts are only counted together, and each text keeps its chosen ones.
    words, total = np.unique(np.concatenate(texts), return_counts=True)
    with_label = np.zeros(len(words))
    for text in (t for t, label in zip(texts, toxic) if label):
        with_label[np.searchsorted(words, text)] += 1
    share = y.mean()
    z = (with_label - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    z = np.where(total >= LEAST_TEXTS, np.abs(z), 0)
    chosen = np.union1d(words[np.argsort(-z)[:FEATURES]][np.sort(-z)[:FEATURES] <= -LEAST_Z], np.array(list(swaps), np.int64))
    kept = []
    for text in texts:
        at = np.minimum(np.searchsorted(chosen, text), len(chosen) - 1)
        kept.append(at[chosen[at] == text])
    rows, columns = np.repeat(np.arange(n), [len(k) for k in kept]), np.concatenate(kept)
    # Counterfactuals: +1 for the group named, -1 for the one it is swapped for.
    partner = np.arange(len(chosen))
    names = np.searchsorted(chosen, np.array(list(swaps), np.int64))
    partner[names] = np.searchsorted(chosen, np.array(list(swaps.values()), np.int64))
    named = partner[columns] != columns
    _, pair_rows = np.unique(rows[named], return_inverse=True)
    pairs = int(pair_rows.max() + 1) if named.any() else 0
    own, other = columns[named], partner[columns[named]]

    weights, bias = np.zeros(len(chosen)), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    momentum, old = weights.copy(), weights.copy()
    # Step per weight: words in few texts may move as fast as common ones.
    curve = np.bincount(columns, minlength=len(chosen)) / n
    if pairs:
        curve += 8 * fairness / pairs * (np.bincount(own, minlength=len(chosen)) + np.bincount(other, minlength=len(chosen)))
    size = 1 / (curve + 1e-3)
    for step in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(_times(rows, columns, momentum, n) + bias, -30, 30)))
        slope = np.bincount(columns, (p - y)[rows], len(chosen)) / n
        if pairs:
            change = _times(pair_rows, own, momentum, pairs) - _times(pair_rows, other, momentum, pairs)
            slope += 2 * fairness / pairs * (
                np.bincount(own, change[pair_rows], len(chosen)) - np.bincount(other, change[pair_rows], len(chosen))
            )
        new = momentum - size * slope
        new = np.sign(new) * np.maximum(np.abs(new) - size * SHRINK, 0)
        momentum, old = new + step / (step + 3) * (new - old), new
        bias -= float((p - y).mean())
    return chosen, old, bias


def _sample(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Word codes and labels of at most ``limit`` labelled texts."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Codes(_word_and_stem)
        for batch in batches:
            words = [_features(t.as_py(), cache) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.int64())), batch.column(1)], ["words", "toxic"])

    table = rows.select("text", "toxic").mapInArrow(codes, "words array<long>, toxic int").toArrow()
    return [w.values.to_numpy() for w in table["words"]], table["toxic"].to_numpy()


def _scorer(docs: DataFrame, labels: DataFrame, sample: int):
    """Function from a column of texts to their scores, fitted and sent to the executors."""
    sent = docs.sparkSession.sparkContext.broadcast(fit(*_sample(docs, labels, sample)))

    def score(texts: pa.Array, cache: Codes) -> np.ndarray:
        words, weights, bias = sent.value
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            own = _features(text.as_py(), cache)
            at = np.minimum(np.searchsorted(words, own), len(words) - 1)
            out[i] = bias + weights[at[words[at] == own]].sum()
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def telling_words() -> Codes:
        """Cache in which tokens without any weight count as no word."""
        words, weights, _ = sent.value
        known = set(words[weights != 0].tolist())

        def code(token: str) -> tuple[int, int]:
            word, stem = _word_and_stem(token)
            return (word, stem) if known & {word, stem, stem ^ _SEVERAL} else (0, 0)

        return Codes(code)

    return score, telling_words


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every whole text.

    ``labels`` has doc_id and toxic (0, 1 or null).  Null and empty texts get the score of a text
    without telling words.  Without labels every score is 0.5 or less.
    """
    score, caches = _scorer(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = caches()
        for batch in batches:
            values = score(batch.column(1), cache)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without the rows scored 0.5 or more; all columns stay as they are."""
    score, caches = _scorer(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = caches()
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text"), cache) < 0.5))

    return docs.mapInArrow(run, docs.schema)
