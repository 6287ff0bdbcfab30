"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, colons, URL schemes and
keywords. From each anchor, a small deterministic parser expands to the boundaries of the candidate
value and validates it. Parsers never backtrack over consumed input, so runtime is linear in the
text length for any input. Neither detection nor redaction requires a shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.llm.batches import MIB, map_texts, slice_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "tel", "secret", "address")

_DIGITS = frozenset(string.digits)
_CAPITALS_AND_DIGITS = _DIGITS | frozenset(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_HOST_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_MAILBOX_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_USER_INFO_CHARS = _MAILBOX_CHARS | frozenset("~!$&*=:")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("_-+/=")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_PADDING_CHARS = frozenset(" \t\"'")
_KEYWORD_SEPARATOR_CHARS = _PADDING_CHARS | frozenset(":=#.")


class Span(NamedTuple):
    """A PII match, with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Anchor(NamedTuple):
    """An anchor's position in a text. Its parser has consumed all input before ``floor``."""

    text: str
    start: int
    end: int
    floor: int


# A parser returns the offset it has consumed up to and the spans it matched.
ParseResult = tuple[int, Sequence[Span]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return the PII ``spans`` (``kind``, ``start``, ``end``) of each (``doc_id``, ``text``) row.

    Offsets are in code points. Spans are sorted in ``KINDS`` order, then by start, and spans of
    different kinds may overlap. Values that fail validation are omitted. Beyond the base kinds,
    ``login`` is the userinfo of a URL; ``account`` is an IBAN, a social security number or a card
    number adjacent to other digits; ``tel`` is a phone number after a keyword or adjacent to other
    digits; ``secret`` is a credential; and ``address`` is an IPv6 address. Keywords are
    case-insensitive.

    Null text is treated as empty, and text is never truncated. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """

    def find_batch_spans(texts: Sequence[bytes]) -> list[list[list[Span]]]:
        automaton = build_anchor_automaton()
        return [
            [find_spans(text.decode(errors="replace"), automaton) for text in texts]
        ]

    return map_texts(
        docs,
        find_batch_spans,
        "spans array<struct<kind: string, start: long, end: long>>",
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null text and text without PII are unchanged.
    If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_anchor_automaton()
        for batch in slice_batches(batches, "text", MIB):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            has_n_chars = "n_chars" in batch.schema.names
            lengths = (
                batch["n_chars"].to_pylist() if has_n_chars else [None] * len(texts)
            )
            for i, raw_text in enumerate(texts):
                text = (raw_text or b"").decode(errors="replace")
                if spans := find_spans(text, automaton):
                    text = redact(text, spans)
                    texts[i], lengths[i] = text.encode(), len(text)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, pa.binary()).cast(
                batch["text"].type, safe=False
            )
            if has_n_chars and pa.types.is_integer(batch["n_chars"].type):
                columns["n_chars"] = pa.array(lengths, batch["n_chars"].type)
            yield pa.record_batch(columns)

    return docs.mapInArrow(redact_batches, docs.schema)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return the PII spans in a single text."""
    parser_offsets: dict[Callable, int] = defaultdict(int)
    spans: set[Span] = set()
    for last_pos, (length, parsers) in automaton.iter(text.encode().lower().decode()):
        for parser in parsers:
            if last_pos + 1 - length >= parser_offsets[parser]:
                anchor = Anchor(
                    text, last_pos + 1 - length, last_pos + 1, parser_offsets[parser]
                )
                parser_offsets[parser], matches = parser(anchor)
                spans.update(matches)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Return ``text`` with each span replaced by a ``[KIND]`` placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps anchors in ASCII-lowercased text to their parsers."""
    parsers_by_anchors = {
        ("@",): (_parse_email,),
        ("+",): (_parse_phone,),
        tuple(string.digits): (_parse_ipv4_address, _parse_card),
        (":",): (_parse_ipv6_address,),
        ("://",): (_parse_login,),
        ("tel:", "phone:", "mobile:", "fax:"): (_parse_phone_after_keyword,),
        ("iban",): (_parse_iban,),
        ("ssn", "social security number"): (_parse_social_security_number,),
        ("password", "passwd", "secret", "token"): (_parse_secret_assignment,),
        ("api_key", "api-key", "apikey"): (_parse_secret_assignment,),
        ("akia",): (_parse_access_key,),
    }
    automaton = ahocorasick.Automaton()
    for anchors, parsers in parsers_by_anchors.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _skip_chars(text: str, pos: int, allowed: frozenset[str]) -> int:
    """Return the end offset of the run of allowed characters starting at ``pos``."""
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _iter_char_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for consecutive runs of allowed characters joined by single separators."""
    while (end := _skip_chars(text, pos, allowed)) > pos:
        yield pos, end
        if end == len(text) or text[end] not in separators:
            return
        pos = end + 1


def _parse_email(anchor: Anchor) -> ParseResult:
    text, start = anchor.text, anchor.start
    while start > anchor.floor and text[start - 1] in _MAILBOX_CHARS:
        start -= 1
    labels = list(_iter_char_groups(text, anchor.end, _HOST_LABEL_CHARS, "."))
    if start == anchor.start or len(labels) < 2:
        return anchor.end, ()
    return labels[-1][1], [Span("email", start, labels[-1][1])]


def _parse_ipv4_address(anchor: Anchor) -> ParseResult:
    parts = [
        part
        for _, part in zip(
            range(4), _iter_char_groups(anchor.text, anchor.start, _DIGITS, ".")
        )
    ]
    if len(parts) < 4:
        return parts[0][1], ()
    octets = [anchor.text[start:end].lstrip("0") or "0" for start, end in parts]
    is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    return parts[-1][1], [Span("ip", anchor.start, parts[-1][1])] if is_valid else ()


def _parse_ipv6_address(anchor: Anchor) -> ParseResult:
    text = anchor.text
    start = anchor.start
    end = _skip_chars(anchor.text, anchor.end, _IPV6_CHARS)
    while start > anchor.floor and text[start - 1] in _IPV6_CHARS:
        start -= 1
    if not _is_word_start(anchor._replace(start=start)):
        start = anchor.end
    value = (
        text[start:end].removesuffix(":")
        if text[end - 2 : end] != "::"
        else text[start:end]
    )
    # Skip short matches: scoped names in source code and slices such as 1::2 are also valid IPv6.
    if sum(map(str.isdigit, value)) < 6 or text[end : end + 1].isalnum():
        return end, ()
    try:
        IPv6Address(value)
    except AddressValueError:
        return end, ()
    return end, [Span("address", start, start + len(value))]


def _parse_card(anchor: Anchor) -> ParseResult:
    def is_card(groups: Sequence[tuple[int, int]]) -> bool:
        digits = "".join(anchor.text[start:end] for start, end in groups)
        return 16 <= len(digits) <= 19 and passes_luhn(digits)

    groups = list(_iter_char_groups(anchor.text, anchor.start, _DIGITS, " -"))
    if is_card(groups):
        return groups[-1][1], [Span("card", anchor.start, groups[-1][1])]
    return groups[-1][1], [
        Span("account", *group) for group in groups if is_card([group])
    ]


def _find_phone_digit_positions(text: str, start: int) -> list[int]:
    return [
        pos
        for pos in range(start, _skip_chars(text, start, _PHONE_CHARS))
        if text[pos] in _DIGITS
    ]


def _parse_phone(anchor: Anchor) -> ParseResult:
    positions = _find_phone_digit_positions(anchor.text, anchor.end)
    if len(positions) < 8 or positions[0] != anchor.end:
        return anchor.end, ()
    if len(positions) <= 15:
        return positions[-1] + 1, [Span("phone", anchor.start, positions[-1] + 1)]
    # Extra digits follow, so end the number at the last separator that gives a valid length.
    ends = [
        positions[i - 1] + 1
        for i in range(8, 16)
        if positions[i] > positions[i - 1] + 1
    ]
    return positions[-1] + 1, [Span("tel", anchor.start, end) for end in ends[-1:]]


def _parse_phone_after_keyword(anchor: Anchor) -> ParseResult:
    start = _skip_chars(anchor.text, anchor.end, _PADDING_CHARS)
    positions = _find_phone_digit_positions(anchor.text, start)
    is_valid = 7 <= len(positions) <= 15 and _is_word_start(anchor)
    return anchor.end, [Span("tel", start, positions[-1] + 1)] if is_valid else ()


def _parse_login(anchor: Anchor) -> ParseResult:
    end = _skip_chars(anchor.text, anchor.end, _USER_INFO_CHARS)
    is_valid = end > anchor.end and anchor.text.startswith("@", end)
    return anchor.end, [Span("login", anchor.end, end)] if is_valid else ()


def _parse_iban(anchor: Anchor) -> ParseResult:
    start, iban = _skip_chars(anchor.text, anchor.end, _KEYWORD_SEPARATOR_CHARS), ""
    if start > anchor.end:
        for group_start, end in _iter_char_groups(
            anchor.text, start, _CAPITALS_AND_DIGITS, " "
        ):
            iban += anchor.text[group_start:end]
            if len(iban) > 34:
                break
            digits = "".join(
                str(int(character, 36)) for character in iban[4:] + iban[:4]
            )
            if len(iban) >= 15 and iban[2:4].isdigit() and int(digits) % 97 == 1:
                return end, [Span("account", start, end)]
    return anchor.end, ()


def _parse_social_security_number(anchor: Anchor) -> ParseResult:
    start = _skip_chars(anchor.text, anchor.end, _KEYWORD_SEPARATOR_CHARS)
    groups = list(_iter_char_groups(anchor.text, start, _DIGITS, "-"))
    is_valid = [end - group_start for group_start, end in groups] == [
        3,
        2,
        4,
    ] and _is_word_start(anchor)
    return anchor.end, [Span("account", start, groups[-1][1])] if is_valid else ()


def _parse_secret_assignment(anchor: Anchor) -> ParseResult:
    operator_pos = _skip_chars(anchor.text, anchor.end, _PADDING_CHARS)
    if not anchor.text.startswith(("=", ":"), operator_pos):
        return anchor.end, ()
    start = _skip_chars(anchor.text, operator_pos + 1, _PADDING_CHARS)
    end = _skip_chars(anchor.text, start, _SECRET_CHARS)
    # After a colon, an alphabetic value is more likely prose than a credential.
    is_valid = end - start >= 8 and (
        anchor.text[operator_pos] == "=" or not anchor.text[start:end].isalpha()
    )
    return (end, [Span("secret", start, end)]) if is_valid else (start, ())


def _parse_access_key(anchor: Anchor) -> ParseResult:
    end = _skip_chars(anchor.text, anchor.start, _CAPITALS_AND_DIGITS)
    is_valid = end - anchor.start == 20 and _is_word_start(anchor)
    return end, [Span("secret", anchor.start, end)] if is_valid else ()


def _is_word_start(anchor: Anchor) -> bool:
    return not anchor.text[max(anchor.start - 1, 0) : anchor.start].isalnum()
