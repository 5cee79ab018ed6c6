"""Synthetic texts and vectors, and reference implementations for the operator tests."""

import random
import re

import numpy as np

from lakeload.llm.words import WORD_PATTERN
from lakeload.runtime.frames import create_local_df
from tests.support import find_connected_components

_SYLLABLES = "ka lo mi ne su ta ri vo pe du an el or im us ché ñá".split()
_SHORT_WORDS = "the of and to in is".split()


def words(seed, count):
    """Generate ``count`` words, mixing synthetic words with common stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed, count):
    """Generate a synthetic text of ``count`` space-separated words."""
    return " ".join(words(seed, count))


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new tokens."""
    tokens, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def split(text):
    """Tokenize ``text`` into words, treating null as empty."""
    return re.findall(WORD_PATTERN, text or "")


def documents(spark, rows, extra_schema=""):
    """Build a three-partition DataFrame from (id, text) rows, or from texts numbered by index."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_df(
        spark, rows, "doc_id long, text string" + extra_schema
    ).repartition(3)


def embeddings(spark, rows):
    """Build a three-partition DataFrame from (id, vector) rows."""
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def with_clashing_columns(df, *names):
    """Add string columns ``names`` and ``a.b`` to exercise name collisions and quoting."""
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in (*names, "a.b")))


def min_id_by_component(ids, edges):
    """Map each id to the smallest id in its connected component."""
    return {node: node for node in ids} | {
        node: component[0]
        for component in find_connected_components(edges)
        for node in component
    }


def cosine_matrix(vectors):
    """Return the pairwise cosine similarity of the rows of ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T
