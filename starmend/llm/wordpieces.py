"""Word-piece counts by one linear pass per word over a longest-match automaton.

The vocabulary is a trie over bytes. When no longer piece matches, a failure
link leads to the node for what is left after taking the longest piece, and a
number stored with the link says how many pieces that took. Greedy
longest-match counts come out without building a piece, in time linear in the
word's length.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmend.llm.texts import tokenizer_file, with_python_columns

# The split pattern published with byte-level vocabularies: a word takes one space before it along.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 100_000
SLICE = 500_000


class LongestMatch:
    """The automaton of a vocabulary that holds every single byte, so that no text is left unmatched."""

    def __init__(self, vocabulary: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if (child := self.next[node].get(byte)) is None:
                    child = self.next[node][byte] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = child
            ends[node] = bool(piece)
        if len(self.next[0]) < 256 or not all(ends[x] for x in self.next[0].values()):
            raise ValueError("the vocabulary must hold each of the 256 bytes as a piece")
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = [(0, byte, child) for byte, child in self.next[0].items()]
        for parent, byte, node in queue:  # grows while it runs: breadth first
            if ends[node]:
                self.popped[node] = 1
            else:
                at, taken = self.fail[parent], self.popped[parent]
                while byte not in self.next[at]:
                    taken += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][byte], taken
            queue.extend((node, b, child) for b, child in self.next[node].items())
        self.known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """How many pieces greedy longest-match takes for ``word``."""
        following, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (child := following[node].get(byte)) is None:
                total += popped[node]
                node = fail[node]
            node = child
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def count_texts(self, texts: list[str]) -> list[list[int]]:
        """Words and pieces of each text."""
        words, pieces, known = [], [], self.known
        for text in texts:
            found = PIECE.findall(text)
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set(found).difference(known):
                known[word] = self.count(word.encode("utf-8", "replace"))
            words.append(len(found))
            pieces.append(sum(map(known.__getitem__, found)))
        return [words, pieces]


def load_ranks(path: str) -> list[bytes]:
    """The pieces of a .tiktoken rank file."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


@lru_cache(maxsize=1)
def load_automaton(path: str) -> LongestMatch:
    return LongestMatch(load_ranks(path))


def count_pieces(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_pieces`` (greedy longest-match pieces) and ``n_split_words`` (the words they lie in).

    ``vocabulary`` is the path of a .tiktoken rank file, by default
    ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR. Null and empty texts count 0; a
    column named like an output is replaced.
    """

    def prepare():
        automaton = load_automaton(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
        return lambda texts: automaton.count_texts(texts)[::-1]

    fields = [T.StructField("n_pieces", T.LongType()), T.StructField("n_split_words", T.LongType())]
    return with_python_columns(docs, text, fields, prepare, SLICE)
