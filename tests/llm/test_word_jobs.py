"""Jobs on the words of documents against brute-force versions.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from price_ledger.llm import queries, source_divergence, spelling_variants, window_dedup

DICE = random.Random(5)
WORDS = ["".join(DICE.choices("abcdeé", k=DICE.randint(1, 6))) for _ in range(60)]
SCHEMA = "doc_id long, text string, lang string, source string, key long, codes string"


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n))


SHARED = prose(30)
TEXTS = [
    (4, f"{prose(20)}\t{SHARED}  {prose(9)}"), (2, f"{SHARED} {prose(5)} {SHARED}"), (9, None), (5, ""), (7, " \n"),
    (6, "ab " * 400), (8, "ab " * 30), (None, SHARED), (3, SHARED[:-1]), (11, prose(3000)), (4, SHARED),
    (12, SHARED.upper()), (13, f"a b {prose(12)}"), (14, f"{SHARED}\x0b{SHARED}"),
    (15, f"\0{SHARED}\0, ({SHARED}) [É]_Ça-B@Z`z{{\x7f"),
]
TEXTS += TEXTS[:2]
PLACES = [("en", "web"), ("en", "books"), ("en", None), (None, "web"), ("de", "web"), ("en", "news")]
DOCS = [(i, text, *PLACES[n % len(PLACES)], n, "x") for n, (i, text) in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("size", [1, 7, 12])
def test_windows_of_earlier_documents_go(docs, size):
    first, texts = {}, []
    for doc_id, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        texts.append((doc_id, words, windows))
        for window in windows if doc_id is not None else ():
            first[window] = min(doc_id, first.get(window, doc_id))
    expected = []
    for doc_id, words, windows in texts:
        gone = [False] * len(words)
        for i, window in enumerate(windows if doc_id is not None else ()):
            if first[window] < doc_id:
                gone[i : i + size] = [True] * size
        edges = [i for i in range(len(words) + 1) if ([False, *gone][i]) != ([*gone, False][i])]
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((doc_id, kept, len(words), list(zip(edges[::2], edges[1::2]))))
    found = [(*r[:3], [tuple(s) for s in r[3]]) for r in window_dedup.drop_earlier_windows(docs, size).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_known_sharers_of_a_chunk_send_rows_of_their_own():
    import numpy as np

    ids, codes = np.array([3, 1, 2, 2, 7]), np.array([5, 5, 5, 5, 6], np.uint64)
    sent = window_dedup._settle(ids, codes, all_of_them=False).to_pylist()
    assert [(r["key"], r["doc_id"]) for r in sent if r["code"] is None] == [(5, 1), (6, 7)]
    assert [(r["code"], r["doc_id"]) for r in sent if r["code"] is not None] == [(5, 2), (5, 3)]
    assert len({r["key"] for r in sent}) == 4


def brute_divergence(docs, min_docs, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words)
        held[lang or ""].update(words.keys())
        counts[lang or "", source or ""].update(words)

    def shares(count, terms):
        total = sum(count[t] for t in terms) + 2 * len(terms)
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang, source in counts:
        terms = [t for t, n in held[lang].items() if n >= min_docs]
        p = shares(counts[lang, source], terms)
        all_of_lang = shares(sum((c for g, c in counts.items() if g[0] == lang), Counter()), terms)
        pairs = []
        for other in (s for g, s in counts if g == lang and s != source):
            q = shares(counts[lang, other], terms)
            pairs.append((-sum(gap(p[t], q[t]) for t in terms), other))
        marks = [(-gap(p[t], all_of_lang[t]), t) for t in terms
                 if counts[lang, source][t] and p[t] > all_of_lang[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
            out += [(lang, source, part, item, -v, n + 1) for n, (v, item) in enumerate(items)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_docs", [2, 100])
def test_source_divergence(spark, docs, min_docs):
    found = source_divergence.source_divergence(docs, min_docs, 3)
    assert rows(found) == brute_divergence(DOCS, min_docs, 3)


def test_the_terms_of_two_sources_meet_once(docs):
    plan = source_divergence.source_divergence(docs, 2)._jdf.queryExecution().optimizedPlan().toString()
    meet = [x for x in plan.splitlines() if re.search(r"Join Inner.*term#\d+ = term#\d+.*source#", x)]
    assert meet and all(re.search(r"source#\d+ < source#\d+", x) for x in meet)


def test_a_language_without_common_terms_has_pairs(spark):
    lone = [(n, w, "xx", f"s{n}", n, "x") for n, w in enumerate(["one", "two", "3"])]
    found = source_divergence.source_divergence(spark.createDataFrame(lone, SCHEMA), 2)
    assert rows(found) == brute_divergence(lone, 2, 10) and found.count() == 6


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("block", [5, 1024])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    letters = random.Random(3)
    counts = {"".join(letters.choices("abé", k=letters.randint(2, 6))): letters.choice([1, 2, 30, 400, 5000])
              for _ in range(250)}
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = [(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()]
    assert rows(found) == sorted(expected, key=repr)
    assert any(forms.get(f) for f in forms.values())


def test_corpus_words(spark):
    texts = [("Straßen straßen ÉCOLIER x",), (None,), ("",), ("écolier a_straßen STRASSEN1",)]
    found = spelling_variants.corpus_words(spark.createDataFrame(texts, "text string"))
    assert rows(found) == [("strassen", 1), ("straßen", 3), ("Écolier", 1), ("écolier", 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert window_dedup.drop_earlier_windows(none).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.corpus_words(none)).count() == 0


def test_removed_words_and_hashes_of_whole_tables(spark, data_dir):
    found = queries.earlier_passages(spark, f"{data_dir}/sf0.001")
    texts = {r.doc_id: r.text or "" for r in queries.read(spark, f"{data_dir}/sf0.001", "documents").collect()}
    whole = [r for r in found.collect() if not r.n_removed]
    assert found.count() == len(texts) and whole
    for r in whole:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        assert r.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest() and r.n_words == len(words)
