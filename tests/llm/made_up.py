"""Small synthetic test corpora, including the edge-case rows that every operator must handle."""

import random

import numpy as np
from pyspark.sql.functions import lit

from onblocks.workspace import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "One two",
    "one  TWO\n",
    "naïve café 日本語 🙂",
    "a\x00b\xa0c",
    "<|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row digest pack about number root size stream bucket lot rank vector shard trusted kept content count"


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu né sa ti vo zu ra fe"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS.split()})


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns to test name collisions."""
    full_rows = [
        (doc_id, text, None, rest[0] if rest else None, len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return with_conflicting_columns(create_local_df(spark, full_rows, DOCUMENTS_SCHEMA))


def make_embeddings_df(spark, rows):
    embedding_rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, embedding_rows, EMBEDDINGS_SCHEMA)
    )


def make_degenerate_vectors(dim: int) -> list:
    padding = [1.0] * (dim - 1)
    return [
        None,
        [],
        [0.0] * dim,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def min_component_ids(adjacency: np.ndarray, ids: list) -> list:
    """Return the smallest non-null id in each node's connected component, given an adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        labels
        != (
            next_labels := np.where(adjacency, labels, labels[:, None])
            .min(axis=1)
            .clip(max=labels)
        )
    ).any():
        labels = next_labels
    label_id_pairs = [
        (label, node_id) for label, node_id in zip(labels, ids) if node_id is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return [min_id_by_label.get(label) for label in labels]
