"""Helpers for testing with small corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key digest content salt size draw copies score spans rank count partition version node".split()


def make_documents_df(spark, rows) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. ``lang`` and ``source`` default to null."""
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``n_words`` random words of two to eight letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``explain``."""
    df.explain()
    return capsys.readouterr().out


def connected_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
