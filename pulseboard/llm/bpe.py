"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Most words never go through merging.  Greedy longest match proposes tokens for each
new word; the proposal is the true encoding exactly when each token is what merging
makes of its own bytes and no merge could cross from one token into the next.  The
second test looks at pairs of tokens only, for all new words of a block at once.
Words that fail it are merged step by step.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pulseboard.llm.texts import blocks, slices
from pulseboard.session import limit_batches

# How the vocabulary's authors split texts into words.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPLIT_ANY = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\s"))
BEYOND_BASIC = re.compile("[\U00010000-\U0010FFFF]")
CACHED_WORDS = 100_000
ENCODED_BYTES = 1 << 18  # splitting makes an object of every word, so few texts at a time
SHORT_WORDS = (8, 16, 32)
STEPS_TOGETHER = 32
NEVER = 1 << 40


@functools.cache
def _split_basic() -> re.Pattern:
    """The same split for texts of characters up to U+FFFF, whose classes are listed, which takes a third of the time."""
    basic = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return re.compile(SPLIT.format(**{
        name: "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", basic))
        for name, kind in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s"))}))


def split_words(text: str) -> list[str]:
    """The words of a text, with the blank before them; together they are the whole text."""
    return (SPLIT_ANY if BEYOND_BASIC.search(text) else _split_basic()).findall(text)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pieces:
    """The bytes that each token of a byte-level vocabulary stands for, with decoding of many texts at once."""

    def __init__(self, spec: str):
        spec, letters = json.loads(spec), byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        made = {token: bytes(letters[c] for c in text) for text, token in spec["model"]["vocab"].items() if text not in self.special}
        made |= {token: text.encode() for text, token in self.special.items()}
        self.bytes_of = [made.get(token, b"") for token in range(1 + max(made))]
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.begins = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of runs of ids; bytes that are not UTF-8 become the replacement character."""
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.flat[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


class BytePairs(Pieces):
    """The merges of the vocabulary, with encoding of many texts at once."""

    def __init__(self, spec: str):
        super().__init__(spec)
        spec, letters, special, size = json.loads(spec), byte_letters(), self.special, len(self.bytes_of)
        vocab = spec["model"]["vocab"]
        self.byte_token = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        left, right, made = (np.array([vocab[t] for t in side]) for side in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.merges = {(a, b): (rank, t) for rank, (a, b, t) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        codes = left * size + right
        order = np.argsort(codes)
        self.codes, self.code_rank = codes[order], order
        # What each token was last merged from, and when; -1: a single byte.
        self.rank, self.left, self.right = (np.full(size, -1) for _ in range(3))
        self.rank[made[::-1]], self.left[made[::-1]], self.right[made[::-1]] = np.arange(len(made))[::-1], left[::-1], right[::-1]
        sound = self.compatible(left, right, np.arange(len(made))) & (np.maximum(self.rank[left], self.rank[right]) < np.arange(len(made)))
        reached = set(self.byte_token.tolist())
        for a, b, t, good in zip(left.tolist(), right.tolist(), made.tolist(), sound.tolist()):
            if good and a in reached and b in reached:
                reached.add(t)
        self.made = made
        self.tokens = {self.bytes_of[t]: t for t in reached}
        self._grow_tree(self.tokens)
        self.forget()

    def _grow_tree(self, tokens: dict[bytes, int]) -> None:
        """A prefix tree of the tokens: sorted steps (node and byte), the nodes they lead to, and each node's token or -1."""
        steps: dict[int, int] = {}
        ends = {}
        for text, token in tokens.items():
            node = 0
            for byte in text:
                node = steps.setdefault(node << 8 | byte, len(steps) + 1)
            ends[node] = token
        self.steps = np.array(sorted(steps))
        self.step_to = np.array([steps[s] for s in self.steps.tolist()])
        self.token_at = np.full(len(steps) + 1, -1)
        self.token_at[[*ends]] = [*ends.values()]

    def forget(self) -> None:
        """Drop all learned words; special tokens are words with one id."""
        self.index = {text: i for i, text in enumerate(self.special)}
        self.word_ids = np.array([*self.special.values()], np.int32)
        self.word_at, self.word_size = np.arange(len(self.special)), np.ones(len(self.special), np.int64)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens a and b, side by side, stay apart in all merges of a rank below ``until``.

        Merging is followed backwards: of the two pieces that touch, the one made last is taken
        apart.  While both pieces stood there, a merge of the two must not have been due.
        """
        apart = np.ones(len(a), bool)
        rows, until = np.arange(len(a)), np.broadcast_to(until, len(a))
        tie_joins = np.zeros(len(a), bool)  # of two equal merges, the one further left comes first
        while len(rows):
            code = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            due = np.where(self.codes[at] == code, self.code_rank[at], NEVER)
            joined = (due < until) | ((due == until) & tie_joins)
            apart[rows[joined]] = False
            go = ~joined & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            rows, a, b = rows[go], a[go], b[go]
            first = self.rank[a] > self.rank[b]
            until = np.where(first, self.rank[a], self.rank[b])
            a, b, tie_joins = np.where(first, self.right[a], a), np.where(first, b, self.left[b]), ~first
        return apart

    def longest_matches(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that begins at each byte, and its size; ``room`` is the distance to the word's end."""
        token, size = self.byte_token[data], np.ones(len(data), np.int64)
        at, state, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            code = state << 8 | data[at + depth]
            step = np.minimum(np.searchsorted(self.steps, code), len(self.steps) - 1)
            on = self.steps[step] == code
            at, state, depth = at[on], self.step_to[step[on]], depth + 1
            ends = self.token_at[state] >= 0
            token[at[ends]], size[at[ends]] = self.token_at[state[ends]], depth
            go = room[at] > depth
            at, state = at[go], state[go]
        return token, size

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by merging: always the pair of lowest rank, leftmost first."""
        tokens = self.byte_token[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)]
        due = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        due = [(rank, i, pair, token) for rank, token, i, pair in due]
        heapq.heapify(due)
        while due:
            _, i, pair, token = heapq.heappop(due)
            j = after[i]
            if tokens[i] is None or j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = token, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (pair := (tokens[x], tokens[y])) in self.merges:
                    rank, token = self.merges[pair]
                    heapq.heappush(due, (rank, x, pair, token))
        return [t for t in tokens if t is not None]

    def _due(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of tokens a and b; NEVER if there is none or b is missing (-1)."""
        code = a * len(self.rank) + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (b >= 0), self.code_rank[at], NEVER)

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short words side by side, one merge each at a time: all ids in a row, and their number per word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max(initial=0))
        done = np.full((len(words), width + 1), -1)
        done[np.arange(width + 1) < sizes[:, None]] = self.byte_token[np.frombuffer(b"".join(words), np.uint8)]
        rows, tokens, due = np.arange(len(words)), done, self._due(done[:, :-1], done[:, 1:])
        column = np.arange(width + 1)
        while len(rows):
            at = due.argmin(1)
            rank = due[np.arange(len(rows)), at]
            go = rank < NEVER
            done[rows[~go]] = tokens[~go]
            rows, at, rank = rows[go], at[go], rank[go]
            after = np.minimum(column + (column > at[:, None]), width)
            tokens = np.take_along_axis(tokens[go], after, 1)
            due = np.take_along_axis(due[go], np.minimum(after[:, :-1], width - 1), 1)
            each = np.arange(len(rows))
            tokens[each, at] = self.made[rank]
            for shift in (0, 1):
                mine, left = each[at >= shift], at[at >= shift] - shift
                due[mine, left] = self._due(tokens[mine, left], tokens[mine, left + 1])
        return done[done >= 0], (done >= 0).sum(1)

    @staticmethod
    def _token_starts(size: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where tokens begin if each word, from ``at`` to its end, is cut into the matches found there."""
        found = []
        for _ in range(STEPS_TOGETHER):
            found.append(at)
            at = at + size[at]
            at, ends = at[at < ends], ends[at < ends]
        for start, end in zip(at.tolist(), ends.tolist()):  # the few words of many tokens, one by one
            steps, rest = size[start:end].tolist(), []
            while start < end:
                rest.append(start)
                start += steps[start - end]
            found.append(np.array(rest))
        return np.sort(np.concatenate(found))

    def learn(self, words: list[str]) -> None:
        """Encode new words: propose, test all pairs of neighbours together, merge only where a test fails."""
        encoded = [word.encode() for word in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(words))
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1])
        token, size = self.longest_matches(np.frombuffer(b"".join(encoded), np.uint8), np.repeat(ends, lengths) - places)
        starts = self._token_starts(size, ends - lengths, ends)
        ids, word = token[starts], np.searchsorted(ends, starts, "right")
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(ids[inner] * len(self.rank) + ids[inner + 1], return_inverse=True)
        good = self.compatible(pairs // len(self.rank), pairs % len(self.rank))[where]
        failed = np.unique(word[inner[~good]])
        # Words of like length are merged together, which keeps the tables narrow.
        *short, long = (failed[np.digitize(lengths[failed], SHORT_WORDS, right=True) == i] for i in range(len(SHORT_WORDS) + 1))
        merged, merged_sizes = zip(*(self.merge_short([encoded[i] for i in group.tolist()]) for group in short))
        others = [self.merge(encoded[i]) for i in long.tolist()]

        sizes = np.bincount(word, minlength=len(words))
        begins = np.cumsum(sizes) - sizes
        failed = np.concatenate([*short, long])
        sizes[failed] = np.concatenate([*merged_sizes, np.fromiter(map(len, others), np.int64, len(others))])
        begins[failed] = len(ids) + np.cumsum(sizes[failed]) - sizes[failed]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.word_at = np.concatenate([self.word_at, len(self.word_ids) + begins])
        self.word_size = np.concatenate([self.word_size, sizes])
        self.word_ids = np.concatenate([self.word_ids, ids, *merged, *others]).astype(np.int32)

    def words_of(self, text: str) -> list[str]:
        if not self.special or not any(s in text for s in self.special):
            return split_words(text)
        parts = self.at_special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split_words(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text's ids."""
        if len(self.index) > CACHED_WORDS:
            self.forget()
        words = [self.words_of(text) for text in texts]
        flat = [word for text in words for word in text]
        if new := list(set(flat) - self.index.keys()):
            self.learn(new)
        found = np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat))
        sizes = self.word_size[found]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.word_ids[np.repeat(self.word_at[found] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.cumsum([0, *map(len, words)])]


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of each whole text.

    ``tokenizer`` is the path of a byte-level tokenizer in JSON form, read once where the job is
    started.  A null text counts as empty and has no ids.  A special token's string in a text gives
    that token's id.  A column named ``into`` is replaced; all other columns and rows stay.
    """
    limit_batches(documents.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = documents.drop(into)
    place = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = BytePairs(spec.value)  # freed when the task ends
        for batch in batches:
            for row, data, offsets in blocks(batch.column(place), ENCODED_BYTES):
                raw, cuts = data.tobytes(), offsets.tolist()
                ids, upto = tables.encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])])
                yield _with(batch.slice(row, len(cuts) - 1), into,
                            pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids, pa.int32())))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; null or empty ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = encoded.drop(into)
    place = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Pieces(spec.value)
        for batch in batches:
            for part in slices(batch):
                column = part.column(place)
                offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
                yield _with(part, into, pa.array(tables.decode(column.flatten().to_numpy(), offsets), pa.string()))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.StringType())]))
