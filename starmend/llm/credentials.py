"""Secret scan: known credential forms, and random strings that a tokenizer needs many tokens for.

Common text packs several characters into each token of a byte-pair vocabulary;
random keys do not. A long unbroken string with few characters per token is
reported, unless it has the form of a digest or identifier that is no secret.
"""

from __future__ import annotations

import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmend.llm.texts import tokenizer_file, with_python_columns
from starmend.llm.wordpieces import PIECE, load_ranks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_=-]{19,}")
# Forms that are long and random but public: digests of 128 to 512 bits and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}", re.IGNORECASE)
# Names in code and paths: parts of letters, or digits alone, joined by _ - or /. They are public if all their letters form words.
IDENTIFIER = re.compile(r"(?:[A-Za-z]+[0-9]{0,4}|[0-9]+)(?:[_/=+-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]+))*[_/=+-]*")
LETTERS = re.compile(r"[A-Za-z]+")
CHARACTERS_PER_TOKEN = 2.0
# Long strings are judged in parts of this size, which keeps the tokenizer's time linear.
PART = 200


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PIECE.pattern, mergeable_ranks={piece: i for i, piece in enumerate(load_ranks(path))}, special_tokens={})


def count_tokens(value: str, encoding: tiktoken.Encoding) -> int:
    return sum(len(encoding.encode_ordinary(value[i : i + PART])) for i in range(0, len(value), PART))


def is_name(value: str, encoding: tiktoken.Encoding, least: float) -> bool:
    """Whether ``value`` has the form of a name, and each run of letters in it is one token or packs ``least`` characters into each."""
    return IDENTIFIER.fullmatch(value) is not None and all(len(x) >= least * n or n == 1 for x in LETTERS.findall(value) for n in [count_tokens(x, encoding)])


def looks_random(value: str, encoding: tiktoken.Encoding, least: float = CHARACTERS_PER_TOKEN) -> bool:
    """Whether ``value`` packs fewer than ``least`` characters into a token and has no public form."""
    if DIGEST.fullmatch(value) or UUID.fullmatch(value):
        return False
    return len(value) < least * count_tokens(value, encoding) and not is_name(value, encoding, least)


def find_spans(text: str, encoding: tiktoken.Encoding, least: float = CHARACTERS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then by kind in the order of KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text) if looks_random(m[0], encoding, least)]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None, least: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind), in code points, end exclusive.

    Kinds: ``assign`` (a value assigned to a password, secret, token or API
    key), ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits)
    and ``random`` (fewer than ``least`` characters per token). Spans of
    different kinds may overlap. ``vocabulary`` is the path of a .tiktoken rank
    file, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR. Null and empty
    texts have no spans; a column named ``secrets`` is replaced.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])

    def prepare():
        encoding = load_encoding(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
        return lambda texts: [[[dict(zip(("start", "end", "kind"), s)) for s in find_spans(t, encoding, least)] for t in texts]]

    return with_python_columns(docs, text, [T.StructField("secrets", T.ArrayType(span))], prepare)
