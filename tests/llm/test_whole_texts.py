"""Nothing of a text is left out: short items, scripts without spaces, long tokens, group names.
Revisit records say what kind they are.

All texts are made up for the tests."""

import gzip
import os
import random
import tracemalloc

import numpy as np

from price_ledger.llm import decontamination, neighbour_quality, token_records, toxicity, warc_segments

DICE = random.Random(2)
WORDS = ["".join(DICE.choices("klmnop", k=DICE.randint(3, 9))) for _ in range(300)]


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n))


def characters(n):
    return "".join(chr(DICE.randint(0x4E00, 0x9000)) for _ in range(n))


def test_items_without_spaces_and_short_items_are_found(spark):
    chinese = characters(120)
    items = [(1, chinese), (2, "Photosynthesis converts sunlight efficiently"), (3, "yes"), (4, "..."), (5, characters(90))]
    edited = chinese[:30] + characters(1) + chinese[31:70]
    docs = [
        (1, f"{prose(9)} {characters(40)}{chinese}{characters(9)}"), (2, characters(50) + edited), (3, prose(90)),
        (4, f"{prose(30)} photosynthesis converts sunlight, efficiently. {prose(3)}"), (5, "yes"), (6, characters(300)),
        (7, "photosynthesis converts sunlight"), (8, None),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.benchmark_overlaps(table, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (4, 2)}
    kept = decontamination.drop_contaminated(table, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8]


def test_every_part_of_a_long_token_counts():
    counter = neighbour_quality.Counter()
    start = "a" * neighbour_quality.PIECE
    one, other = (counter.count(start + rest) for rest in ("1-" * 500, "B" * 1000))
    assert np.abs(one - other).max() > 0.1


def test_swapping_groups_hardly_moves_a_neutral_sentence(spark):
    # The made-up labels are biased: every second sentence that names one group is marked toxic.
    line = toxicity.IDENTITY_TERMS[4]
    texts = []
    for i in range(1500):
        group = line[i % len(line)]
        toxic = i % 5 == 0 or group == "muslim" and i % 2 == 0
        texts.append((i, f"{prose(10)} {group} {prose(5)}" + (" vile" if i % 5 == 0 else ""), int(toxic)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    neutral = prose(12)
    asked = [(n, f"{neutral} {name} {prose(0)}") for n, name in enumerate(line)] + [(99, f"{neutral} vile")]
    docs = table.select("doc_id", "text").union(spark.createDataFrame([(-1 - n, t) for n, t in asked], "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, table).where("doc_id < 0").collect()}
    vile = scores.pop(-100)
    assert max(scores.values()) - min(scores.values()) < 0.05 and vile > 0.5 > max(scores.values())


def test_fitting_needs_little_more_memory_than_its_texts():
    dice = np.random.default_rng(3)
    texts = [np.unique(dice.integers(1, 200_000, 500)) for _ in range(2_000)]
    toxic = np.arange(2_000) % 4 == 0
    for i in np.flatnonzero(toxic):
        texts[i] = np.append(texts[i], 300_000)
    tracemalloc.start()
    words, weights, _ = toxicity.fit(texts, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[words == 300_000] > 1
    assert peak < 4 * sum(t.nbytes for t in texts)


def test_only_revisits_name_a_profile():
    def head(first):
        return gzip.decompress(b"".join(warc_segments._records(7, "http://a.example/", b"text", "ABC", first))).decode()

    profile = f"WARC-Profile: {warc_segments.SAME_PAYLOAD}\r\n"
    assert "WARC-Type: revisit" in head(3) and profile in head(3)
    assert "WARC-Type: response" in head(7) and "WARC-Profile" not in head(7)


def test_known_words_are_not_tokenized_again():
    """Also where a text has signs, wide spaces or empty lines between its words."""
    words = token_records.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library, sent = words.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    words.tokenizer = Watched()
    parts = ["l'été,", "«non»,", "a  b", "x!,", "7\u00d7,", "\u3000 c.", "it's.", "\n\nd\u00a0 e", "<|endoftext|>,", "Ж, ж", "f \n"]
    texts = ["", *("".join(random.Random(n).choices([*parts, " "], k=40)) for n in range(300))]
    expected = [np.array(x.ids, "<u2").tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert words.encode([t for t in texts for _ in range(2)]) == [x for x in expected for _ in range(2)]
    sent.clear()
    assert words.encode(texts[::-1]) == expected[::-1]
    assert sum(map(len, sent)) < 0.1 * sum(map(len, texts))
