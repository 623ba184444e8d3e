"""Byte-pair encoding and decoding with one trie per set of words.

The last token of a prefix's encoding is fixed by the prefix alone, and a
token sequence is an encoding exactly when each neighbouring pair is. So the
distinct words form a trie, and a depth-first walk gives each node its last
token from those of its ancestors: words that share a prefix share its work.
In sorted order the words are that walk, and the path to the current node is
all of the trie that is held. An automaton over the vocabulary tells which
tokens end at a node.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, normalizers, pre_tokenizers

from starmend.llm.texts import tokenizer_file, with_python_columns

END = "</w>"
CACHED_WORDS = 100_000
CACHED_PAIRS = 300_000
SLICE = 500_000
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The vocabulary's split pattern: contractions, letter runs, single digits, runs of other visible characters.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Libraries know different versions of Unicode. Texts with characters from here on are split by the tokenizers library.
RECENT = regex.compile(r"[^\x00-\u052f]")


def _characters(kind: str) -> str:
    """Characters that match ``kind``, as the inside of a character class.

    Composing and lower-casing turn some characters into others further on, all of them before U+3000.
    """
    return "".join(f"\\u{ord(c):04x}" for c in map(chr, range(0x3000)) if regex.match(kind, c))


# The split pattern for all other texts, spelled out for the standard library, which is faster.
PIECE = re.compile(
    PATTERN.replace(r"[\p{L}]", f"[{_characters(r'\p{L}')}]")
    .replace(r"[\p{N}]", f"[{_characters(r'\p{N}')}]")
    .replace(r"\s\p{L}\p{N}", WHITE + _characters(r"[\p{L}\p{N}]"))
)
NORMALIZER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
SPLITTER = pre_tokenizers.Split(Regex(PATTERN), behavior="removed", invert=True)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TrieEncoder:
    """Encodes and decodes with a word-end BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        self.names = {i: name for name, i in [*vocabulary.items(), *self.special.items()]}
        self.lengths = {i: len(self._symbols(name)) for name, i in vocabulary.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.bytes = byte_characters()
        self.edges: dict[int, tuple | None] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self._build_automaton(vocabulary)
        self.words: dict[str, bytes] = {}  # token ids as 32-bit integers

    def _build_automaton(self, vocabulary: dict[str, int]) -> None:
        """A state per beginning of a token: where each symbol leads, the longest shorter state, and the tokens that end there."""
        self.steps: list[dict[str, int]] = [{}]
        own: dict[int, tuple[int, int]] = {}
        for name, token in vocabulary.items():
            state, symbols = 0, self._symbols(name)
            for symbol in symbols:
                following = self.steps[state].get(symbol)
                if following is None:
                    following = self.steps[state][symbol] = len(self.steps)
                    self.steps.append({})
                state = following
            own[state] = len(symbols), token
        self.shorter = [0] * len(self.steps)
        # (length, token) of all tokens that end at a state, longest first.
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.steps)
        level = [0]
        while level:
            reached = []
            for state in level:
                for symbol, following in self.steps[state].items():
                    shorter = self._step(self.shorter[state], symbol) if state else 0
                    self.shorter[following] = shorter
                    self.ends[following] = (own[following], *self.ends[shorter]) if following in own else self.ends[shorter]
                    reached.append(following)
            level = reached

    def _step(self, state: int, symbol: str) -> int:
        """The state for the longest end of what was read, with ``symbol`` added, that begins a token."""
        while (following := self.steps[state].get(symbol)) is None:
            if not state:
                return 0
            state = self.shorter[state]
        return following

    @staticmethod
    def _symbols(name: str) -> list[str]:
        return [*name[: -len(END) - 1], name[-len(END) - 1 :]] if name.endswith(END) and name != END else [*name]

    def _edges_of(self, token: int) -> tuple | None:
        if token not in self.edges:
            self.edges[token] = self._edges(self.names[token])
        return self.edges[token]

    def _edges(self, name: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]] | None:
        """What stands at the left and right edge while BPE builds a token, each with the rank that replaces it.

        None for a token that BPE never builds from its own symbols.
        """
        parts, left, right = self._symbols(name), [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return None
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        never = len(self.ranks)
        return [*left, (name, never)], [*right, (name, never)]

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (None: begin a word): no merge crosses their border first."""
        edges = self._edges_of(token)
        if before is None or edges is None:
            return edges is not None
        right, left = self._edges_of(before)[1], edges[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            across = self.ranks.get((a, b))
            # Of equal merges the leftmost goes first: the one inside ``before``, then the one across.
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if i == len(right) - 1 and j == len(left) - 1:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _last_token(self, state: int, last: list[int]) -> int:
        """The last token of a path's encoding, given the path's state; ``last`` has that of every shorter prefix."""
        pairs, size = self.pairs, len(last)
        for length, token in self.ends[state]:
            pair = last[-length] if length <= size else None, token
            fits = pairs.get(pair)
            if fits is None:
                if len(pairs) >= CACHED_PAIRS:
                    pairs.clear()
                fits = pairs[pair] = self._follows(*pair)
            if fits:
                return token
        raise ValueError(f"no token of the vocabulary ends a path of {size + 1} symbols")

    def _spelled(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(self.bytes[b] for b in word.encode("utf-8", "replace"))

    def add_words(self, words: set[str]) -> None:
        """Encode new words together, each shared prefix once."""
        path, states, last = "", [0], []
        for spelled, word in sorted((self._spelled(word), word) for word in words):
            # Go back to where this word leaves the path. Its last symbol is one of its own, as it ends a word.
            body, shared = spelled[:-1], 0
            for a, b in zip(path, body):
                if a != b:
                    break
                shared += 1
            path = body
            del states[shared + 1 :], last[shared:]
            for symbol in body[shared:]:
                state = self._step(states[-1], symbol)
                last.append(self._last_token(state, last))
                states.append(state)
            token = self._last_token(self._step(states[-1], spelled[-1] + END), last)
            tokens, at = [token], len(spelled) - self.lengths[token]
            while at:
                token = last[at - 1]
                tokens.append(token)
                at -= self.lengths[token]
            self.words[word] = struct.pack(f"={len(tokens)}i", *reversed(tokens))

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The words of a text after composing and lower-casing its characters one by one."""
        if RECENT.search(text):
            return [piece for piece, _ in SPLITTER.pre_tokenize_str(NORMALIZER.normalize_str(text))]
        return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token's own string in a text counts as that token."""
        parts = [[p if p in self.special else self.pieces(p) for p in self.split_special.split(t)] if "<|" in t else [self.pieces(t)] for t in texts]
        words = {w for text in parts for p in text if isinstance(p, list) for w in p}
        if len(self.words) > CACHED_WORDS:
            self.words = {w: self.words[w] for w in words if w in self.words}
        self.add_words(words.difference(self.words))
        found = self.words.__getitem__
        joined = (b"".join(b"".join(map(found, p)) if isinstance(p, list) else struct.pack("=i", self.special[p]) for p in text) for text in parts)
        return [np.frombuffer(ids, np.int32) for ids in joined]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names joined by spaces, special tokens included, as for any vocabulary without a decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encode_documents(docs: DataFrame, text: str = "text", tokenizer: str | None = None, decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and, if ``decode``, ``decoded`` (the text that the ids decode to).

    ``tokenizer`` is the path of a word-end BPE file, by default
    ``word_bpe_49k.json`` in TOKENIZER_DIR. Null and blank texts give no ids and
    an empty decoded text. Rows are independent: repeated rows and an empty
    table need no special care, and a column named like an output is replaced.
    """

    def prepare():
        encoder = load_encoder(tokenizer or tokenizer_file("word_bpe_49k.json"))

        def encode(texts: list[str]) -> list:
            ids = encoder.encode_all(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), *([[encoder.decode(x) for x in ids]] if decode else [])]

        return encode

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *([T.StructField("decoded", T.StringType())] if decode else [])]
    return with_python_columns(docs, text, fields, prepare, SLICE)
