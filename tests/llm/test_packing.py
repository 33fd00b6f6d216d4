"""Packed pieces: the public tokenizer's ids, no gaps, no overlaps, and little padding."""

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pulseboard.llm import packing
from pulseboard.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _public(tokenizer):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer)


def test_ids_equal_the_tokenizer(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    public, draw = _public(tokenizer), random.Random(2)
    bits = ["a", "B", "é", "É", "H̱", "Σ", "ς", " ", "\n", "\x1c", "\x85", " ", "'s", "'S", "n't", "12", "٣", "!?", "<|endoftext|>",
            "<|EndOfText|>", "日本", "😀", "Hello", "İ", "ß", "​", "</w>", "_", "-"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randrange(14))) for _ in range(3000)] + ["a" * 5000]
    for part in (texts[:10], texts, texts[5:]):
        ids, upto = tokens.encode(pa.array(part))
        assert [ids[a:b].tolist() for a, b in zip(upto, upto[1:])] == [public.encode(t, add_special_tokens=False).ids for t in part]


def test_every_id_has_one_place(spark, tokenizer):
    draw = random.Random(3)
    texts = [" ".join(draw.choice(("sun", "Moon,", "stars!", "x9")) for _ in range(draw.choice((1, 5, 20, 90)))) for _ in range(400)]
    texts += [None, "", " \n", "<|endoftext|>"] + ["the same text"] * 300
    rows = [(i, t, 1, 2, 3) for i, t in enumerate(texts)] + [(0, "an id again", 1, 2, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, offset int, pack_task int").repartition(7)
    packed = packing.pack(packing.token_pieces(documents, tokenizer, size=64), size=64)
    found, public = packed.collect(), _public(tokenizer)
    wanted = collections.Counter((i, (*public.encode(t or "", add_special_tokens=False).ids, 1)) for i, t, *_ in rows)
    by_text = collections.defaultdict(list)
    for r in found:
        assert r["length"] == len(r["token_ids"]) <= 64 and r["start"] % 64 == 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes())
        by_text[r["doc_id"], r["doc_tokens"]].append(r)
    assert collections.Counter((i, tuple(x for r in sorted(pieces, key=lambda r: r["start"]) for x in r["token_ids"]))
                               for (i, _), pieces in by_text.items()) == wanted
    sequences = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == len(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]] += r["token_ids"]
    assert sorted(sequences) == [*range(len(sequences))] and max(map(len, sequences.values())) <= 64
    assert {r["sequence_id"]: r["token_ids"] for r in packing.sequences(packed).collect()} == sequences
    total = sum(map(len, sequences.values()))
    assert len(sequences) <= 1.02 * total / 64 + 1
    assert packing.pack(packing.token_pieces(documents.limit(0), tokenizer)).count() == 0


@pytest.mark.parametrize("histogram", [{1: 10 ** 12}, {2048: 5}, {1500: 10 ** 9, 548: 10 ** 9 - 3, 7: 2}, {700: 11, 1: 3},
                                       {n: 10 ** 9 // n for n in range(1, 2049)}])
def test_patterns_hold_all_pieces_of_any_count(histogram):
    length, first, copies, sequence, offset = packing.pack_lengths(histogram)
    assert (offset + copies * length <= 2048).all() and len(length) < 400_000
    for size, count in histogram.items():
        starts = first[length == size]
        assert starts[0] == 0 and (np.diff(starts) > 0).all() and starts[-1] < count
