"""Writer for member files: one line of ascending, comma-separated track ids per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.frames import collect_at_most, create_small_df
from shoal.operators.ranking import collect_list_by_rank
from shoal.storage.files import create_file, publishing

MAX_CLUSTERS = 1_000_000

# Duplicate ids are run-length encoded, with at most this many per run.
_COPIES_PER_RUN = 100_000
_RUN_TEXT = "concat(repeat(concat(track_id, ','), copies - 1), track_id)"
# Ids that differ only in this many low bits are concatenated in the same task.
_CHUNK_BITS = 16


class MemberFile:
    """Formats (``cluster_id``, ``track_id``) rows as lines in ascending cluster order, preserving duplicates."""

    def __init__(self, members: DataFrame):
        cluster_stats = members.groupBy("cluster_id").agg(
            F.count("*"), F.min("track_id"), F.max("track_id")
        )
        clusters = collect_at_most(cluster_stats, MAX_CLUSTERS, "clusters").sort_by(
            "cluster_id"
        )
        cluster_ids, member_counts, first_ids, last_ids = (
            column.to_pylist() for column in clusters.columns
        )
        *prefixes, self._ending = _build_line_prefixes(member_counts, last_ids)
        schema = "cluster_id bigint, line_no bigint, n_members bigint, first_id bigint, last_id bigint, lead_in string"
        columns = (
            cluster_ids,
            range(len(cluster_ids)),
            member_counts,
            first_ids,
            last_ids,
            prefixes,
        )
        self._clusters = create_small_df(members.sparkSession, schema, *columns)
        self._runs = (
            members.groupBy("cluster_id", "track_id")
            .count()
            .selectExpr(
                "*", f"explode(sequence(0, count - 1, {_COPIES_PER_RUN})) AS run"
            )
            .selectExpr("*", f"int(least(count - run, {_COPIES_PER_RUN})) AS copies")
            .join(F.broadcast(self._clusters), "cluster_id")
        )

    def line_numbers(self) -> DataFrame:
        """Return the mapping from ``cluster_id`` to ``line_no``."""
        return self._clusters.select("cluster_id", "line_no")

    def lines(self) -> DataFrame:
        """Return each cluster's ``line_no``, ``n_members`` and ``line``.

        Small id ranges are concatenated in parallel before being combined into a line.
        """
        group_keys = ["cluster_id", "line_no", "n_members"]
        return (
            self._runs.groupBy(
                *group_keys, F.shiftright("track_id", _CHUNK_BITS).alias("chunk")
            )
            .agg(
                F.array_join(
                    collect_list_by_rank(F.expr(_RUN_TEXT), "track_id"), ","
                ).alias("text")
            )
            .groupBy(group_keys)
            .agg(F.array_join(collect_list_by_rank("text", "chunk"), ",").alias("line"))
        )

    def write(self, path: str) -> None:
        """Atomically publish a flat directory whose part files, concatenated in name order, form the member file.

        No task has to hold a whole line in memory: the ids are sorted as rows and written with a comma as the record
        separator, so a line can span any number of files. The last file contains the final id and newline.
        """
        spark = self._runs.sparkSession
        sorted_runs = (
            self._runs.withColumn(
                "copies", F.expr("copies - int(track_id = last_id AND run = 0)")
            )
            .filter("copies > 0")
            .withColumn(
                "lead_in", F.expr("if(track_id = first_id AND run = 0, lead_in, '')")
            )
            .orderBy("line_no", "track_id", "run")
        )
        with publishing(spark, path) as staging_dir:
            sorted_runs.selectExpr(f"concat(lead_in, {_RUN_TEXT})").write.text(
                staging_dir, compression="none", lineSep=","
            )
            create_file(spark, f"{staging_dir}/part-last.txt", self._ending)


def _build_line_prefixes(member_counts: list[int], last_ids: list[int]) -> list[str]:
    """Return the text between each line's first id and the preceding comma, then the text after the final comma.

    A line's last id has no trailing comma, so it is written as a prefix of the next id that does have one.
    """
    prefixes, pending = [], ""
    for member_count, last_id in zip(member_counts, last_ids):
        prefixes.append(pending if member_count > 1 else "")
        if member_count > 1:
            pending = ""
        pending += f"{last_id}\n"
    return [*prefixes, pending]
