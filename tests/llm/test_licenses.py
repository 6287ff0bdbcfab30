import random

import pytest

from routebook.llm.licenses import evaluate, scan_licenses, to_postfix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    plain_words_of,
    random_text,
    with_conflicting_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_base_phrase_positions_match_brute_force(documents):
    rng = random.Random(0)
    fragments = "CC by cc-BY nc General Public License all rights reserved écc by2 lesser mit".split()
    fragments += ["all rights", "general\npublic"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" ,\n_") for _ in range(60))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by cc by",
        random_text(1, 200_000) + " All rights reserved",
    ]
    actual = index_by_id(scan_licenses(with_conflicting_columns(documents(texts))))
    for doc_id, words in enumerate(map(plain_words_of, texts)):
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (actual[doc_id].n_words, actual[doc_id].base_places) == (
            len(words),
            [start for start, _ in matches],
        )
        assert actual[doc_id].base_labels == sorted({label for _, label in matches})
        assert (
            set(actual[doc_id].base_labels) <= set(actual[doc_id].labels)
            and 0 <= actual[doc_id].score <= 1
        )


def test_spdx_operator_precedence():
    assert to_postfix("a or b and c with d".split()) == "a b c d with and or".split()
    assert to_postfix("( a or b ) and c or d".split()) == "a b or c and d or".split()


@pytest.mark.parametrize(
    "expression", ["", "a or", "or a", "a b", "( a", "a )", "( )", "a ( b )"]
)
def test_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(expression.split())
    assert evaluate(expression) == ({"unknown"}, 0.9)


@pytest.mark.parametrize(
    "expression, families, restriction",
    [
        ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1),
        ("MIT AND GPL-2.0-or-later", {"mit", "gpl"}, 0.6),
        ("GPL-2.0+ WITH Classpath-exception-2.0", {"gpl"}, 0.45),
        ("CC0-1.0 OR MIT AND AGPL-3.0", {"cc0", "mit", "agpl"}, 0.0),
        ("(CC0-1.0 OR MIT) AND CC-BY-NC-SA-4.0", {"cc0", "mit", "cc-by-nc"}, 0.8),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, {"mit"}, 0.1, id="deep"),
    ],
)
def test_evaluates_spdx_expressions(expression, families, restriction):
    assert evaluate(expression) == (families, pytest.approx(restriction))


def test_detects_license_notices_and_spdx_tags(documents):
    cases = {
        "Under the GNU Lesser General Public License.": (["gpl", "lgpl"], 0.4),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.8),
        "é /* SPDX-License-Identifier: MIT OR GPL-2.0 */\nand more": (
            ["gpl", "mit"],
            0.1,
        ),
        "SPDX-License-Identifier: ISC SPDX-License-Identifier: MPL-2.0": (
            ["isc", "mpl"],
            0.4,
        ),
        "The MIT License. All rights reserved.": (["mit", "reserved"], 1.0),
        "Wir kommen mit, permit license": ([], 0.0),
    }
    actual = index_by_id(scan_licenses(documents(list(cases))))
    assert [
        (actual[doc_id].labels, actual[doc_id].score) for doc_id in range(len(cases))
    ] == list(cases.values())


def test_null_ids_duplicate_ids_and_empty_input(documents):
    rows = scan_licenses(
        documents([(1, "cc by"), (1, "cc by"), (None, "cc by")])
    ).collect()
    assert [(row.doc_id, row.base_places) for row in rows] == [
        (1, [0]),
        (1, [0]),
        (None, [0]),
    ]
    assert scan_licenses(documents([])).collect() == []
