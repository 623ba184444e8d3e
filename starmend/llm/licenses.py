"""License scan: one Aho-Corasick automaton finds notices, a shunting-yard parser reads identifier tags."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmend.llm.texts import with_python_columns

# Phrases that name a license, as lower-case words, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Wording of further notices. A notice's label is added to those of the phrases above.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
# How freely a text under each label may be reused: 1 without conditions of note, 0 not at all.
FREEDOM = {
    "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "cc-by-nd": 0.1,
    "reserved": 0.0,
}
# What an exception (the right side of WITH) adds to the freedom of its license.
EXCEPTION_BONUS = 0.2
BINDS = {"or": 1, "and": 2, "with": 3}

# Letters and digits stay (A-Z in lower case), as do all bytes of characters beyond ASCII; others part words.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.ASCII | re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")


def label_of(identifier: str) -> str:
    """The label of a license identifier: its family name, without version and suffix."""
    name = identifier.lower()
    families = sorted({*FREEDOM}, key=len, reverse=True)
    return next((f for f in families if name == f or name.startswith((f + "-", f + "+"))), name)


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: a license expression as operands followed by their operator.

    ``with`` binds closest, then ``and``, then ``or``, each from the left.
    Reading stops at the first token that cannot continue the expression, so
    text after it on the line does no harm; a bracket left open is closed.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in EXPRESSION_TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or word in BINDS:
                break
            else:
                output.append(token)
                operand_next = False
        elif word in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
    if operand_next:  # an operator, or a bracket, still waits for its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return [*output, *(x for x in reversed(waiting) if x != "(")]


def evaluate(postfix: list[str], freedom: Mapping[str, float] = FREEDOM) -> tuple[set[str], float | None]:
    """Labels and freedom of a postfix expression.

    ``or`` lets the reader choose the freer side, ``and`` binds to the stricter
    one, ``with`` loosens its license. An unknown license has freedom 0.
    """
    stack: list[tuple[set[str], float, str]] = []
    for token in postfix:
        if token not in BINDS:
            label = label_of(token)
            stack.append(({label}, freedom.get(label, 0.0), token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(({*left[0], f"{min(left[0])}-with-exception"}, min(1.0, left[1] + EXCEPTION_BONUS), ""))
        else:
            stack.append((left[0] | right[0], (max if token == "or" else min)(left[1], right[1]), ""))
    return (stack[0][0], stack[0][1]) if stack else (set(), None)


@lru_cache(maxsize=1)
def notice_automaton() -> ahocorasick.Automaton:
    """All phrases with a space on either side: it runs over words joined by single spaces."""
    automaton = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple:
    """One row of ``scan_licenses``: words, places, first, last, labels of phrases, all labels, freedom."""
    words = text.encode("utf-8", "replace").translate(TO_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, more, rates, tagged = [], set(), set(), [], False
    word = at = 0  # words that end before the place ``at``
    for end, phrase in notice_automaton().iter(joined):
        word += joined.count(" ", at, end)
        at = end
        if phrase in PHRASES:
            places.append(word - 1 - phrase.count(" "))
            base.add(PHRASES[phrase])
        elif phrase in NOTICES:
            more.add(NOTICES[phrase])
        else:
            tagged = True
    for line in TAG_LINE.findall(text) if tagged else ():
        labels, rate = evaluate(to_postfix(line))
        more |= labels
        rates += [] if rate is None else [rate]
    stated = rates or [FREEDOM[x] for x in base | more if x in FREEDOM]
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(base | more), min(stated, default=0.0)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licenses that each text names.

    New columns: ``n_license_words`` (words of letters and digits), ``n_phrases``
    (places where a phrase of PHRASES stands), ``first_phrase`` and
    ``last_phrase`` (their smallest and largest start, in words from 0, else
    null), ``phrase_labels`` and ``license_labels`` (arrays; the second adds
    notices and identifier tags) and ``freedom``: from 0 (no known license, or
    none that allows reuse) to 1, by the strictest tag, or without tags the
    strictest notice. Null and empty texts name none. A column named like an
    output is replaced.
    """
    long, labels = T.LongType(), T.ArrayType(T.StringType())
    kinds = {"n_license_words": long, "n_phrases": long, "first_phrase": long, "last_phrase": long, "phrase_labels": labels, "license_labels": labels, "freedom": T.DoubleType()}

    def prepare():
        return lambda texts: list(zip(*map(scan_text, texts)))

    return with_python_columns(docs, text, [T.StructField(k, v) for k, v in kinds.items()], prepare)
