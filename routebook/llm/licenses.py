"""Detect licence notices and SPDX tags in texts and score their restrictiveness.

A single Aho-Corasick pass over a text's words finds every notice phrase and tag. The expression
after a tag, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``, is parsed with the
shunting-yard algorithm. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from routebook.llm.batches import map_texts
from routebook.llm.words import PUNCTUATION_TRANSLATION

# Phrases whose match positions are reported, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Lowercase phrases from well-known licence notices, mapped to their labels.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "unlicense",
}
TAG_PHRASE = "spdx license identifier"

# Restrictiveness of each licence family, from 0 (unrestricted) to 1 (no rights granted).
RESTRICTIVENESS_SCORES = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "unknown": 0.9,
    "reserved": 1.0,
}
# Multiplier applied to a licence's score when it has a WITH exception.
_WITH_EXCEPTION = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION_PATTERN = re.compile(rb"[ \t]*:?([a-z0-9.+() \t-]*)")
_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_WORD_PATTERN = re.compile(rb"[^ ]+")


class LicenseScan(NamedTuple):
    """Licence scan result for a single text."""

    n_words: int
    base_places: list[int]
    base_labels: list[str]
    labels: list[str]
    expressions: list[str]
    score: float


_SCAN_SCHEMA = (
    "n_words long, base_places array<long>, base_labels array<string>, labels array<string>, "
    "expressions array<string>, score double"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return one row of licence scan results per input row (``doc_id``, ``text``).

    ``n_words`` counts runs of letters, digits and non-ASCII characters. ``base_places`` lists the
    zero-based word positions where a base phrase starts, and ``base_labels`` lists their labels.
    ``labels`` also includes the labels of all other notices and of the SPDX ``expressions``.
    ``score`` is the highest restrictiveness found, or 0 if there are no matches. An OR expression
    takes the score of its least restrictive option.

    Null text is treated as empty, and texts are never truncated. Malformed expressions are labelled
    ``unknown``. Null and duplicate ids pass through, other columns are ignored, and empty input
    produces empty output.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return map_texts(
        docs, lambda texts: zip(*(_scan(t, automaton) for t in texts)), _SCAN_SCHEMA
    )


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix (shunting-yard algorithm). Raises ValueError if malformed."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"unexpected {token!r}")
        if token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("a bracket is closed that was not opened")
            operator_stack.pop()
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Return the licence families and restrictiveness score of an SPDX expression."""

    def resolve_operand(
        operand: str | tuple[set[str], float],
    ) -> tuple[set[str], float]:
        if not isinstance(operand, str):
            return operand
        return {get_license_family(operand)}, RESTRICTIVENESS_SCORES[
            get_license_family(operand)
        ]

    try:
        postfix = to_postfix(_TOKEN_PATTERN.findall(expression.lower()))
    except ValueError:
        return resolve_operand("unknown")
    stack: list[str | tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        (right_families, right_score), (left_families, left_score) = resolve_operand(
            stack.pop()
        ), resolve_operand(stack.pop())
        if token == "with":
            stack.append((left_families, left_score * _WITH_EXCEPTION))
        else:
            stack.append(
                (
                    left_families | right_families,
                    (min if token == "or" else max)(left_score, right_score),
                )
            )
    return resolve_operand(stack.pop())


def get_license_family(identifier: str) -> str:
    """Return the longest known family that prefixes an identifier such as ``cc-by-nc-4.0``."""
    name = f"{identifier.rstrip('.+')}-"
    return max(
        (f for f in RESTRICTIVENESS_SCORES if name.startswith(f"{f}-")),
        key=len,
        default="unknown",
    )


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> LicenseScan:
    words = text.translate(PUNCTUATION_TRANSLATION).split()
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    base_positions = []
    base_labels = set()
    labels = set()
    tag_positions = []
    # (first word index, last word index, label) of each notice not contained in a longer match.
    notices: list[tuple[int, int, str]] = []
    last_word, prev_end = -1, 0
    for end, phrase in automaton.iter(padded_text):
        last_word = last_word + padded_text.count(" ", prev_end, end)
        prev_end = end
        first_word = last_word - phrase.count(" ")
        if phrase == TAG_PHRASE:
            tag_positions.append(last_word)
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        if phrase in BASE_PHRASES:
            base_positions.append(first_word)
            base_labels.add(label)
        while notices and notices[-1][0] >= first_word:
            notices.pop()
        if not notices or notices[-1][1] < last_word:
            notices.append((first_word, last_word, label))

    score = max((RESTRICTIVENESS_SCORES[label] for *_, label in notices), default=0.0)
    expressions = list(dict.fromkeys(_extract_spdx_expressions(text, tag_positions)))
    for families, expression_score in map(evaluate, expressions):
        labels |= families
        score = max(score, expression_score)
    return LicenseScan(
        len(words),
        sorted(base_positions),
        sorted(base_labels),
        sorted(labels),
        expressions,
        score,
    )


def _extract_spdx_expressions(
    text: bytes, tag_positions: Sequence[int]
) -> Iterator[str]:
    """Yield the expression after each tag, reading at most to the next tag or the end of the line.

    ``tag_positions`` holds the index of each tag's last word.
    """
    if not tag_positions:
        return
    word_ends = [
        word.end()
        for word in _WORD_PATTERN.finditer(text.translate(PUNCTUATION_TRANSLATION))
    ]
    limits = [
        word_ends[position - TAG_PHRASE.count(" ")] - TAG_PHRASE.index(" ")
        for position in tag_positions[1:]
    ]
    lowercase_text = text.lower()
    for position, limit in zip(tag_positions, [*limits, len(text)]):
        yield _EXPRESSION_PATTERN.match(lowercase_text, word_ends[position], limit)[
            1
        ].decode().strip(" \t-.")
