"""The text jobs against brute-force versions, on small made-up rows with odd ones among them."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from price_ledger.llm import (
    decontamination,
    graph_search,
    host_reputation,
    induced_sorting,
    neighbour_quality,
    pieces,
    simhash_dedup,
    suffix_dedup,
    token_records,
    toxicity,
    warc_segments,
)

random.seed(11)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


SHARED = prose(120)
#: id, text, and a column whose name also occurs inside the jobs
DOCS = [
    (1, f"{prose(50)} {SHARED} {prose(30)}", "x"),
    (2, f"{prose(9)}\n{SHARED}", "x"),
    (3, None, "x"),
    (4, "", None),
    (5, prose(300), "x"),
    (5, prose(40), "x"),
    (6, "é" * 700, "x"),
    (7, "ab " * 900, "x"),
    (None, prose(60), "x"),
    (8, prose(20_000), "x"),
]
DOCS += [(9, DOCS[4][1], "x"), (10, DOCS[4][1].replace(" ", "  ", 1).upper(), "x"), DOCS[0]]
SCHEMA = "doc_id long, text string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def repeated(texts, size):
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    starts, base = [], 0
    for t in texts:
        starts += [base + i for i in range(len(t) - size + 1) if seen[t[i : i + size]] > 1]
        base += len(t)
    return starts


@pytest.mark.parametrize("direct", [0, 9, 10**6])
def test_induced_sorting(monkeypatch, direct):
    monkeypatch.setattr(induced_sorting, "SMALL", direct)
    monkeypatch.setattr(induced_sorting, "IN_MEMORY", 64)  # nearly every queue is a file
    for _ in range(60):
        letters = random.choice([b"a", b"ab", b"abc", bytes(range(256))])
        texts = [bytes(random.choices(letters, k=random.randint(0, 60))) for _ in range(random.randint(1, 8))]
        texts.append(texts[0][3:])
        for size in (1, 3, 9):
            assert induced_sorting.repeated_starts(texts, size).tolist() == repeated(texts, size)


def expected_report(docs):
    texts = [(d[1] or "").encode() for d in docs]
    covered = np.zeros(sum(map(len, texts)) + 1, int)
    for s in repeated(texts, 400):
        covered[s : s + 400] = 1
    expected, at = [], 0
    for d, t in zip(docs, texts):
        own = covered[at : at + len(t)]
        kept = bytes(b for b, c in zip(t, own) if not c)
        spans = int((np.diff(own, prepend=0) == 1).sum())
        expected.append((d[0], len(t), int(own.sum()), spans, hashlib.sha256(kept).hexdigest()))
        at += len(t)
    return sorted(expected, key=repr)


def test_removal_report(docs, none):
    assert rows(suffix_dedup.removal_report(docs)) == expected_report(DOCS)
    assert suffix_dedup.removal_report(none).count() == 0


def test_a_passage_in_many_contexts_is_not_sorted_in_one_task(spark, monkeypatch):
    limit, sort = 8_000, suffix_dedup._sort_shards

    def watched(batches, size):
        batches, held = list(batches), Counter()
        for batch in batches:
            for anchor, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                held[anchor] += len(data)
        assert max(held.values(), default=0) <= limit
        yield from sort(iter(batches), size)

    monkeypatch.setattr(suffix_dedup, "SHARD", limit)
    monkeypatch.setattr(suffix_dedup, "CROWDED", limit)
    monkeypatch.setattr(suffix_dedup, "_sort_shards", watched)
    many = [(i, f"{prose(60)} {SHARED} {prose(60)}") for i in range(60)] + [(60, "ab " * 900), (61, f"{SHARED} {SHARED}")]
    assert rows(suffix_dedup.removal_report(spark.createDataFrame(many, "doc_id long, text string"))) == expected_report(many)


def test_drop_repeats_keeps_rows_and_columns(docs):
    cut = suffix_dedup.drop_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(DOCS)
    assert not any(SHARED in (r.text or "") for r in cut.collect())


def _fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, none):
    found = rows(simhash_dedup.near_duplicates(docs))
    bits = [_fingerprint(t) for _, t, _ in DOCS]
    label = list(range(len(DOCS)))
    for _ in DOCS:
        label = [min(label[j] for j in range(len(DOCS)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(DOCS))]
    smallest = {k: min((d[0] for d, m in zip(DOCS, label) if m == k and d[0] is not None), default=None) for k in label}
    assert found == sorted(((d[0], f"{b:016x}", smallest[k]) for d, b, k in zip(DOCS, bits, label)), key=repr)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 5, 6, 7, 8, None} - {
        d for d in (2,) if smallest[label[1]] != 2
    }
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_every_pair_within_three_bits_is_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 8)
    start = random.getrandbits(64)
    words = {start} | {start ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 3))) for _ in range(300)}
    signed = [(w - (1 << 64) if w >> 63 else w,) for w in words]
    links = simhash_dedup.near_links(spark.createDataFrame(signed, "bits long"))
    from price_ledger.llm.components import components

    groups = components(links).collect()
    assert len(groups) == len(words) and len({g.component for g in groups}) == 1


def test_components_read_their_links_once(spark):
    from price_ledger.llm.components import components

    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    chain = spark.range(20).selectExpr("id + 1 a", "id b").mapInArrow(count, "a long, b long")
    groups = components(chain).collect()
    assert sorted((g.node, g.component) for g in groups) == [(i, 0) for i in range(21)]
    assert read.value == 20


def test_benchmark_overlaps(spark, docs, none):
    words = SHARED.split()
    changed = " ".join(w if i % 9 else "zzz" for i, w in enumerate(words[20:60]))
    items = [(1, changed), (2, prose(40)), (3, None), (4, "a b"), (None, SHARED), (5, " ".join(words[3:9]).upper())]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (10, 10**6):
        found = decontamination.benchmark_overlaps(docs, bench, block_words=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (1, 5), (2, 5)}
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(DOCS) - 3
    assert decontamination.benchmark_overlaps(none, bench).count() == 0
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_host_reputation(spark):
    urls = [f"http://bad.site.net/{i}" for i in range(40)] + [f"http://good.site.net/{i}" for i in range(40)]
    urls += ["http://Sub.Example.ORG/es/1?x", "http://example.org/en/17", "http://a.com/de/", "no url", None, "x://new.site.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = spark.createDataFrame([(i, int(i >= 40)) for i in range(80)] + [(80, None)], "page_id long, good int")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, known).collect()}
    assert {found[i].verdict for i in range(40)} == {"block"} and {found[i].verdict for i in range(40, 80)} == {"allow"}
    assert [found[i].rule for i in range(80, 86)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None, None]
    assert (found[80].host, found[80].path, found[84].host) == ("sub.example.org", "/es/1", "")
    assert host_reputation.judge_urls(pages, known.limit(0)).count() == len(urls)


def test_token_records(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer, expected, at = Tokenizer.from_file(path), {}, 0
    own = [d for d in DOCS if d[0] != 5 and d[0] != 1]
    for doc_id, text, _ in sorted(own, key=lambda d: d[0] or 0):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[doc_id] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    index = token_records.write_token_records(spark.createDataFrame(own, SCHEMA), path)
    assert {r[0]: tuple(r[1:]) for r in token_records.read_token_records(spark, index).collect()} == expected
    assert token_records.read_token_records(spark, token_records.write_token_records(none, path)).count() == 0
    with pytest.raises(ValueError):
        token_records.unframe(token_records.frame(b"abcd")[:-5] + b"xxxxx")


def test_archives(spark):
    html = ["<p>" + prose(9000), "", None, "same", "same", "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://x/ y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc_segments.page_payloads(spark, warc_segments.write_archives(pages)).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert found[i].payload_bytes == len(data)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: 1, 4: 3}
    assert warc_segments.page_payloads(spark, warc_segments.write_archives(pages.limit(0))).count() == 0


def test_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel(path)
    texts = ["", " ", "  a  b\n c ", "日本語 text", "\t\ttab", "a" * 1000, "<s> <0x41>", "é" * 50, *(d[1] or "" for d in DOCS)]
    assert [i.tolist() for i in model.encode(texts)] == [model.library.encode(t) for t in texts]
    assert all(r.lossless for r in pieces.encode_pieces(docs, path).collect())
    # Viterbi finds the largest sum of scores among all ways to cut a word.
    words = ["▁then", "▁other", "ration", "▁in"]
    score = {p: s for p, s in zip(model.pieces, map(model.library.get_score, range(len(model.pieces))))}

    def best(word):
        return max((score[word[:i]] + best(word[i:]) for i in range(1, len(word) + 1) if word[:i] in score), default=-9e9) if word else 0

    for word in words:
        (_, ids), = model._viterbi([word])
        found = [model.pieces[i] for i in np.frombuffer(ids, np.int32)]
        assert "".join(found) == word and abs(sum(score[p] for p in found) - best(word)) < 1


def test_toxicity(spark, docs, none):
    # Made-up sentences; the labels are biased against one group.
    texts = [prose(12) + (" vile" if i % 3 == 0 else "") + (" muslim" if i % 3 == 0 or i % 11 == 0 else " christian" if i % 5 == 0 else "") for i in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(9999, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(table, labels).where("held_out").collect()
    assert len(found) > 60 and all(r.predicted == (r.doc_id % 3 == 0) for r in found)
    words, weights, _ = toxicity.fit(*toxicity._sample(table, labels, 600))
    weight = dict(zip(words.tolist(), weights.tolist()))
    group = [weight[toxicity.word_code(w)] for w in ("muslim", "christian")]
    assert abs(group[0] - group[1]) < 0.2 * weight[toxicity.word_code("vile")]
    assert toxicity.drop_toxic(table, labels).count() == 400
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == len(DOCS)
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_quality(spark, docs, none):
    texts = [prose(60) if i % 3 else " | ".join(random.choices(WORDS, k=60)) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in neighbour_quality.score_quality(table, labels).collect())
    assert neighbour_quality.score_quality(docs, labels.limit(0)).count() == len(DOCS)
    assert neighbour_quality.score_quality(none, labels).count() == 0


@pytest.mark.parametrize(("queries", "rows"), [(1024, 64), (4, 2)])  # one task a shard, and several
def test_nearest_vectors(spark, monkeypatch, queries, rows):
    monkeypatch.setattr(graph_search, "QUERIES_PER_ROW", queries)
    monkeypatch.setattr(graph_search, "ROWS_PER_TASK", rows)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 12))
    vectors[100:400] = vectors[100]  # many equal vectors
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1020, [1.0, 2.0])]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in graph_search.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        order = sorted((i for i in range(900) if i != q), key=lambda i: (-float((vectors[i] * vectors[q]).sum()), i))
        hits += len(set(order[:10]) & set(found[q]))
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.9 * 450
    assert graph_search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0
