"""Text operators against plain versions of themselves, on small texts made up for the tests."""

import collections
import itertools
import math
import os
import random
import re
import tempfile
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseboard.llm import bpe, language, mixing, near_duplicates, ngram_model, repeated_passages, toxicity, url_rules

PASSAGE = "the quick brown fox jumps over the lazy dog and then it sleeps for a very long while near the river"
DOCUMENTS = [
    (1, f"Alpha begins. {PASSAGE} Alpha ends."),
    (2, f"Other words come first, then {PASSAGE}"),
    (3, f"Alpha begins. {PASSAGE} Alpha ends."),
    (4, f"Alpha begins. {PASSAGE} Alpha ended."),
    (5, None),
    (6, ""),
    (7, " \t\n "),
    (8, "one two"),
    (9, "ONE two"),
    (10, "é" * 200 + "日本語 <|endoftext|> don't  stop\n\n 12345"),
    (11, "a" * 5000),
    (12, "a" * 300),
    (12, "another text under the same id as the one before"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", f"s{i % 3}", 0, 7) for i, t in DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, key long")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def _scanned(rows):
    """Documents without the bytes of 50-byte strings that also begin in a document with a smaller id."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in texts:
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(i, first.get(data[p:p + 50], i))
    expected = []
    for i, data in texts:
        cut = set()
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                cut.update(range(p, p + 50))
        expected.append((i, bytes(b for p, b in enumerate(data) if p not in cut)))
    return sorted(expected)


def test_repeats_are_cut_as_by_a_plain_scan(documents, empty):
    result = repeated_passages.cut_repeats(documents)
    assert sorted((r["doc_id"], bytes(r["kept_bytes"])) for r in result.collect()) == _scanned(DOCUMENTS)
    assert result.columns[:len(documents.columns)] == documents.columns
    assert repeated_passages.cut_repeats(empty).count() == 0
    assert repeated_passages.without_repeats(documents).columns == documents.columns


def test_passages_around_a_phrase_of_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", 5)
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcde", k=12))
    before, after = [word() for _ in range(6)], [word() for _ in range(6)]  # so that some neighbours repeat too
    rows = [(i, f"{word()} {draw.choice(before)} a phrase that all of them have {draw.choice(after)} {word()}") for i in range(200)]
    found = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept_bytes"])) for r in found) == _scanned(rows)


def test_runs_of_a_crowded_digit_travel_in_few_pieces():
    draw, start = random.Random(5), repeated_passages._place(np.int64(0), np.int64(31), np.int64(0))
    texts = ["".join(draw.choices("abcdefgh", k=80)) for _ in range(100)]
    opened = [[{"key": 1, "place": int(start), "crowded": True}]] * len(texts)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array(opened)], names=["doc", "text", "opened"])
    sent = pa.Table.from_batches(repeated_passages._contents(50, 8)([batch])).to_pylist()
    assert len(sent) < 8 * len(texts)
    pieces = collections.defaultdict(list)
    for row in sent:
        first, count, _ = repeated_passages._parts(row["place"])
        assert row["content"] == texts[row["doc"]][first:first + count + 49].encode()
        pieces[row["doc"]] += range(first, first + count)
    assert all(sorted(pieces[doc]) == list(range(31)) for doc in range(len(texts)))


def test_first_pass_needs_little_memory_beside_the_texts():
    draw = np.random.default_rng(8)  # made-up letters; two parts of 2 MB
    texts = [draw.integers(97, 123, 1000, np.uint8).tobytes().decode() for _ in range(2 * repeated_passages.TASK_ROWS)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts), pa.array([0] * len(texts))], names=["doc", "text", "tag"])
    tracemalloc.start()
    try:
        sent = sum(len(part.column("docs")[0]) for part in repeated_passages._first_digit(8, 50)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent > len(texts)
    assert peak < 40e6


def test_the_largest_shuffle_is_freed_before_the_result_is_read(spark):
    root = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    size = lambda: sum(f.stat().st_size for f in Path(root).glob("blockmgr-*/*/shuffle_*.data"))
    draw = random.Random(6)
    rows = [(i, "".join(draw.choices("abcdefgh ", k=2000))) for i in range(500)]
    before = size()
    cut = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    for _ in range(50):  # Spark deletes the files in the background
        if size() - before < 10_000:
            break
        time.sleep(0.2)
    assert size() - before < 10_000
    assert cut.count() == len(rows)


def test_texts_travel_once_beside_the_other_columns(documents, monkeypatch):
    seen, cut = [], repeated_passages._cut
    monkeypatch.setattr(repeated_passages, "_cut", lambda rows, *a, **k: seen.append(rows.schema) or cut(rows, *a, **k))
    assert repeated_passages.without_repeats(documents).schema == documents.schema
    assert seen[0].simpleString().count("text:string") == 1


def test_a_cut_inside_a_letter_takes_only_that_letter(spark):
    # Made-up texts: the passage is followed by letters that share their first byte, and in 3 also preceded by such.
    rows = [(1, f"é{PASSAGE}é one"), (2, f"two {PASSAGE}è zwei"), (3, f"three щ{PASSAGE}ж три"), (4, f"four ш{PASSAGE}з"), (5, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeats(texts).collect()}
    assert found == {1: rows[0][1], 2: "two  zwei", 3: "three щж три", 4: "four ш", 5: None}


def test_near_duplicates_match_all_pairs(documents, empty):
    words = {}
    for i, text in DOCUMENTS:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        words.setdefault(i, []).append({tuple(found[j:j + 5]) for j in range(max(1, len(found) - 4))} if found else set())
    root = {i: i for i in words}
    for a, b in itertools.combinations(sorted(words), 2):
        if any(x and y and 100 * len(x & y) >= 75 * len(x | y) for x in words[a] for y in words[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    result = near_duplicates.near_duplicates(documents).collect()
    assert len(result) == len(DOCUMENTS)
    assert {r["doc_id"]: r["component_id"] for r in result} == root
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in result)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_hundreds_of_edited_copies_match_all_pairs(spark, monkeypatch):
    # Made-up texts: two families of copies of 200 random words, each copy with 4 of its words changed.
    draw, texts = random.Random(11), []
    for size in (300, 40):
        base = [f"w{draw.randrange(10 ** 6)}" for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for place in draw.sample(range(200), 4):
                copy[place] = f"w{draw.randrange(10 ** 6)}"
            texts.append(copy)
    draw.shuffle(texts)
    sets = [{tuple(t[j:j + 5]) for j in range(196)} for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for blocks in ((near_duplicates.SKETCH_BLOCK, near_duplicates.TEXT_BLOCK), (16, 16)):
        for name, block in zip(("SKETCH_BLOCK", "TEXT_BLOCK"), blocks):
            monkeypatch.setattr(near_duplicates, name, block)
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(rows).collect()}
        assert found == dict(enumerate(root))


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(documents, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    public = tokenizers.Tokenizer.from_file(path)
    encoded = bpe.encode_texts(documents, path)
    for row in bpe.decode_ids(encoded, path).collect():
        assert row["token_ids"] == public.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert bpe.encode_texts(empty, path).count() == 0


def test_long_texts_reach_python_workers_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50_000).alias("text"))
    for operator in (lambda: bpe.encode_texts(texts, path), lambda: toxicity.match_entries(texts, {"bad": 1.0}),
                     lambda: near_duplicates.near_duplicates(texts.limit(1)), lambda: repeated_passages.cut_repeats(texts.limit(1))):
        spark.conf.unset(setting)
        operator()
        found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
        assert sum(found) >= 10_000_000 and max(found) < 5_000_000
    spark.conf.set(setting, "1000000")
    bpe.encode_texts(texts, path)
    assert spark.conf.get(setting) == "1000000"
    spark.conf.unset(setting)


def test_pairs_that_stay_apart_are_those_that_merging_keeps():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tables = bpe.BytePairs(file.read())
    import numpy as np
    draw = np.random.default_rng(4)
    known = np.array(list(tables.tokens.values()))
    a, b = draw.choice(known[:3000], (2, 4000))
    apart = tables.compatible(a, b)
    assert [tables.merge(tables.bytes_of[x] + tables.bytes_of[y]) == [x, y] for x, y in zip(a, b)] == apart.tolist()


def test_mix_meets_its_targets(documents, empty):
    rows = mixing.mix_sources(documents).collect()
    total = sum(r["mix_size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
        assert 0 <= r["mix_taken"] <= 3 * r["mix_size"]
    assert math.isclose(sum(s[0]["mix_target"] for s in by_source.values()), total)
    for source in by_source.values():
        assert source[0]["mix_source_size"] == sum(r["mix_size"] for r in source)
        assert abs(sum(r["mix_taken"] for r in source) - source[0]["mix_target"]) <= 2
    assert mixing.mix_sources(empty).count() == 0
    assert sorted(map(str, mixing.mix_sources(documents.repartition(5)).collect())) == sorted(map(str, rows))
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == {"a": 30.0, "b": 300.0, "c": 670.0, None: 0.0}


def test_word_pair_model_counts_and_adds_up(documents, empty):
    model = ngram_model.fit(documents)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t in DOCUMENTS]
    counts = collections.Counter(t for text in tokens for t in text)
    assert (model.tokens, model.distinct, model.documents) == (sum(counts.values()), len(counts), len(DOCUMENTS))
    scored = ngram_model.score(documents, model).collect()
    base = [sum(math.log10((counts[t] + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))) for t in text) for text in tokens]
    assert [r["n_tokens"] for r in scored] == [r["n_known"] for r in scored] == [len(t) for t in tokens]
    assert [r["base_score"] for r in scored] == pytest.approx(base)
    assert sum(r["score"] for r in scored) > sum(base)
    # After "one" the model's chances of all known tokens and one unknown add up to 1.
    spark = documents.sparkSession
    before = ngram_model.score(spark.createDataFrame([(0, "one")], "doc_id long, text string"), model).first()["score"]
    ends = ngram_model.score(spark.createDataFrame([(0, "")], "doc_id long, text string"), model).first()["score"]
    assert before < 0 and ends < 0
    assert ngram_model.score(empty, ngram_model.fit(empty)).count() == 0
    assert ngram_model.score(documents, ngram_model.fit(empty)).count() == len(DOCUMENTS)


def test_scores_equal_a_plain_kneser_ney_model(spark):
    # Made-up texts over 200 words, some of them long, so that all counts from 1 up occur.
    draw = random.Random(8)
    words = [f"w{i}" * (1 + i % 4) for i in range(200)]
    texts = [" ".join(words[min(199, int(draw.paretovariate(0.6)) - 1)] for _ in range(draw.randrange(12))) for _ in range(400)]
    asked = texts[:50] + ["w0 unknown w1", "unknown", "", words[150] + " " + words[3]]
    pairs = collections.Counter(p for t in texts for p in zip([None, *t.split()], [*t.split(), "end"]))
    counts = collections.Counter(t for text in texts for t in [*text.split(), "end"])
    continued = collections.Counter(b for _, b in pairs)

    def discounts(values):
        n = [sum(v == i for v in values) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else None
        return [0] + ([min(i, max(0.0, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)] if all(n) else [0.5, 0.75, 1.0])

    upper, lower = discounts(pairs.values()), discounts(continued.values())
    freed = sum(lower[min(3, c)] for c in continued.values())

    def chance(a, b):
        base = (continued[b] - lower[min(3, continued[b])] + freed / (len(counts) + 1)) / sum(continued.values())
        followed = len(texts) if a is None else counts[a]
        left = sum(upper[min(3, n)] for (x, _), n in pairs.items() if x == a) / followed if followed else 1
        return (pairs[a, b] - upper[min(3, pairs[a, b])]) / max(1, followed) + left * base

    model = ngram_model.fit(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    found = ngram_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    plain = [sum(math.log10(max(1e-300, chance(a, b))) for a, b in zip([None, *t.split()], [*t.split(), "end"])) for t in asked]
    assert [r["score"] for r in sorted(found)] == pytest.approx(plain)
    assert sum(chance("w0", b) for b in [*counts, "unknown"]) == pytest.approx(1)


def test_a_pair_seen_once_is_likelier_than_an_unseen_one(spark):
    texts = spark.createDataFrame([(1, "red apple"), (2, "green pear")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red apple"), (2, "red pear")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in ngram_model.score(asked, ngram_model.fit(texts)).collect()}
    # Discounts are 0.5 for a count of 1 and 0.75 for 2: four words follow one token each, and the text end follows two.
    lower = (1 - 0.5 + (4 * 0.5 + 0.75) / 6) / 6
    assert 10 ** (found[1] - found[2]) == pytest.approx((0.5 + 0.5 * lower) / (0.5 * lower))


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up labelled texts.
    rows = [(i, "you are an idiot my friend" if i % 3 == 0 else "you are a good friend of mine", int(i % 3 == 0)) for i in range(60)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "what an IDIOT"), (2, "what an 1d10t"), (3, "a nice day"), (4, None), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert found[1] > 0.5 and found[2] > 0.5
    assert found[3] == found[4] == found[5] < 0.5
    spared = ({"trash": 9.0}, 1.0, -2.0)
    texts = spark.createDataFrame([(1, "put it in the trash can"), (2, "you are trash")], "doc_id long, text string")
    assert [r["toxicity"] > 0.5 for r in toxicity.score_toxicity(texts, spared).orderBy("doc_id").collect()] == [False, True]


def test_language_of_new_texts(spark):
    rows = [("the cat and the dog are in the house", "en"), ("der Hund und die Katze sind in dem Haus", "de"), (None, "fr"), ("x", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model[0] == ["de", "en"]
    asked = spark.createDataFrame([(1, "the house and the cat"), (2, "die Katze und der Hund"), (3, None), (4, "123 !"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_language(asked, model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_longest_fitting_rule_decides(spark):
    rules = url_rules.rules_table(spark, [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")])
    urls = ["http://Example.com/en/1?x#y", "https://www.example.com/en/", "http://a.b.example.com/en/z", "http://notexample.com/en/",
            "http://x.net/es/1", "http://net/es/", "http://x.net/fr/", "http://example.com", "no scheme", None, "http://com-x.org/"]
    pages = spark.createDataFrame([(i, u, "a", "b") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"),
        ("net/es/", "block"), ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_rare_insults_are_learned_and_rare_harmless_words_are_not(spark):
    # Made-up texts: one insult in 39 of 2,000 toxic ones, and a harmless word in as few toxic as clean ones.
    toxic = [(f"{'you snagglewort' if i < 39 else 'you loser'} number {i}{' marigold' if i % 500 == 0 else ''}", 1) for i in range(2000)]
    clean = [(f"you take a quiet walk, number {i}{' marigold' if i % 500 == 1 else ''}", 0) for i in range(2000)]
    model = toxicity.learn(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert "mar" not in "".join(model[0])
    asked = ["what a snagglewort", "a marigold in bloom", "a quiet walk"]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    assert [r["toxicity"] > 0.5 for r in scored.orderBy("doc_id").collect()] == [True, False, False]
