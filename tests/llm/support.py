"""Synthetic text generators and naive reference implementations for the operator tests."""

import hashlib
import random
import re
import string

from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00 a\x00",
    "É é    😀 漢字",
    "\x1c\x85 it's 12",
]


def random_text(seed, num_words):
    """Generate a sequence of random words that is specific to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def plain_words_of(text):
    return words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles_of(words):
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def index_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    column_names = """row_id row_hash key node root kept component_id n_shingles digest vector copies score
        spans start end origin labels leaks token_ids n_tokens held_out row quality host path"""
    return df.withColumns({name: lit("mine") for name in column_names.split()})
