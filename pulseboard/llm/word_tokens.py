"""Token ids of whole texts under a public lower-case word tokenizer, many texts at once.

The tokenizer drops white space and never joins what stands on both sides of it, so each distinct
word is split and encoded once, however often it occurs.  Texts that hold the string of a special
token are left to the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from pulseboard.llm.bpe import byte_letters

WORD_END = "</w>"
# How the vocabulary's authors split words further.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
SPLIT_ASCII = "(" + SPLIT.format(L="a-z", N="0-9", S=r"\t-\r ") + ")"
SPLIT_ANY = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}") + r"|\n")
KNOWN_WORDS = 1_000_000


class WordTokens:
    """An encoder that remembers up to about ``KNOWN_WORDS`` words for as long as it lives."""

    def __init__(self, spec: str):
        self.whole = Tokenizer.from_str(spec)
        spec, letters = json.loads(spec), byte_letters()
        self.special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"])
        # Merging goes by rank: single bytes, bytes that end a word, then the merges in their order.  A line
        # feed stands for the end of a word, since no word holds one.
        vocab, pairs = spec["model"]["vocab"], spec["model"]["merges"]
        order = [*letters, *(c + WORD_END for c in letters), *("".join(p if isinstance(p, list) else p.split(" ")) for p in pairs)]
        ranks: dict[bytes, int] = {}
        for token in order:
            text, end = (token[:-len(WORD_END)], b"\n") if token.endswith(WORD_END) else (token, b"")
            ranks.setdefault(bytes(letters[c] for c in text) + end, len(ranks))
        self.id_of = np.array([vocab[token] for token in dict.fromkeys(order)], np.int32)
        self.is_end = np.array([token.endswith(WORD_END) for token in dict.fromkeys(order)])
        self.merging = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Split new words into parts and encode each distinct part once."""
        is_ascii = pc.string_is_ascii(words)
        simple, others = words.filter(is_ascii), _strings(words.filter(pc.invert(is_ascii)))
        # Letters are lowered one by one: no special form of sigma at the end of a word.
        lowered = unicodedata.normalize("NFC", "\n".join(others)).replace("Σ", "σ").lower()
        lines = [pc.replace_substring_regex(pc.ascii_lower(simple), SPLIT_ASCII, r"\1 ")]
        if others:
            lines.append(pc.split_pattern(pa.array([" ".join(SPLIT_ANY.findall(lowered))]), "\n").flatten())
        parts = pc.ascii_split_whitespace(pa.concat_arrays(lines))
        coded = parts.flatten().dictionary_encode()
        known = _strings(coded.dictionary)
        filled = np.array([part != "" for part in known], bool)
        ranks = self.merging.encode_to_numpy("\n".join([*filter(None, known), ""]), disallowed_special=())
        sizes = np.zeros(len(known), np.int64)
        sizes[filled] = np.diff(np.flatnonzero(self.is_end[ranks]), prepend=-1)
        ids, sizes = _gather(self.id_of[ranks], np.cumsum(sizes) - sizes, sizes, coded.indices.to_numpy())
        upto = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(parts.value_lengths().to_numpy()))]
        self.index.update(zip([*_strings(simple), *others], range(len(self.index), len(self.index) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + upto[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(upto)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (no nulls) in a row, and the offsets of each text's ids."""
        special = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False) if self.special else np.zeros(len(texts), bool)
        words = pc.ascii_split_whitespace(pc.if_else(pa.array(special), "", texts) if special.any() else texts)
        per_text = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        known = _strings(coded.dictionary)
        if len(self.index) > KNOWN_WORDS:
            self._forget()
        new = np.array([word not in self.index for word in known], bool)
        if new.any():
            self._learn(coded.dictionary.filter(pa.array(new)))
        place = np.fromiter(map(self.index.__getitem__, known), np.int64, len(known))
        ids, sizes = _gather(self.ids, self.starts, self.sizes, place[coded.indices.to_numpy()])
        upto = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_text))]
        if special.any():
            runs = [ids[a:b] for a, b in zip(upto[:-1], upto[1:])]
            for i in np.flatnonzero(special).tolist():
                runs[i] = np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
            ids, upto = np.concatenate(runs), np.append(0, np.cumsum([*map(len, runs)]))
        return ids, upto


def _strings(words: pa.Array) -> list[str]:
    """Words without a line feed as Python strings, cut from one text, which is much faster than one by one."""
    if not len(words):
        return []
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py().split("\n")


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ids at ``places`` in a row, and their sizes."""
    sizes = sizes[places]
    upto = np.cumsum(sizes)
    return ids[np.repeat(starts[places] - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)], sizes
