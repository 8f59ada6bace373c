"""Atomic commits of numbered output directories."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from shoal.storage.files import create_file, list_names


@dataclass(frozen=True)
class Commit:
    """A fully written, committed output directory."""

    number: int
    kind: str
    folder: str


class CommitLog:
    """A single-writer log of the commits under one path.

    Each attempt writes to its own directory and then creates a marker in ``_commits``. Readers rely only on
    the markers, so an interrupted attempt is never visible, and nothing is renamed, overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished(self) -> list[Commit]:
        """Return all completed commits in ascending order."""
        commits = []
        for name in list_names(self.spark, f"{self.path}/_commits"):
            number, kind, _ = name.split("-")
            commits.append(Commit(int(number), kind, f"{self.path}/{name}"))
        return commits

    @contextmanager
    def commit(self, number: int, kind: str) -> Iterator[str]:
        """Yield an output directory and commit it if the block exits without an error."""
        name = f"{number:010d}-{kind}-{uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        create_file(self.spark, f"{self.path}/_commits/{name}")


def pin_settings(spark: SparkSession, path: str, **settings: float) -> None:
    """Record the settings that the state under ``path`` depends on, and raise if a later run uses different ones."""
    requested = ",".join(f"{name}={value}" for name, value in sorted(settings.items()))
    recorded = list_names(spark, f"{path}/_settings")
    if not recorded:
        create_file(spark, f"{path}/_settings/{requested}")
    elif recorded != [requested]:
        raise ValueError(
            f"The state in {path} was made with {recorded[0]}, not {requested}"
        )
