"""Assemble CSV lines into records in parallel, supporting quoted fields that span any number of lines.

As in Python's ``csv`` module, a quote opens a quoted field only at the start of the field. A line's final quote state
therefore depends on its initial state. Each *run* of consecutive lines is parsed speculatively from both initial
states (outside and inside quotes), and lines that share a record in both cases are concatenated locally. The actual
state is then resolved from one row per run. Only the few records that remain fragmented are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.text import ends_inside_quotes
from shoal.operators.joins import lookup_join
from shoal.storage.scratch import materialize, materialize_with_metrics

# Maximum size of a single Spark string value.
MAX_RECORD_BYTES = (1 << 31) - (1 << 20)

_RUN_KEYS = ["run", "block", "file_id"]
# The arrays are indexed by the run's initial state: 0 for outside quotes, 1 for inside.
_FRAGMENT_SCHEMA = (
    "run bigint, lines_before bigint, n_lines bigint, text string, is_last boolean, "
    "open_before array<boolean>, open_after array<boolean>, records_before array<bigint>"
)


class CsvRecords:
    """CSV records assembled from rows of ``file_id``, ``block``, ``line_no`` and ``line``.

    Each block must be in a single partition, in line order. The text is materialized only once.
    """

    def __init__(self, lines: DataFrame):
        line = F.col("line")
        line_keys = lines.select("file_id", "block", "line_no")
        end_states = F.array(
            ends_inside_quotes(line), ends_inside_quotes(F.concat(F.lit('"'), line))
        )
        flagged = lines.select(*line_keys.columns, line, end_states.alias("ends_open"))
        fragments = materialize(
            flagged.mapInArrow(
                _join_runs, f"{line_keys.schema.toDDL()}, {_FRAGMENT_SCHEMA}"
            ),
            "csv-pieces",
        )
        runs, metrics = materialize_with_metrics(
            _resolve_run_states(fragments.filter("is_last")),
            "csv-runs",
            n_runs=F.count("*"),
            n_cut=F.count("unclosed_no"),
        )
        self.has_unclosed = metrics["n_cut"] > 0
        self._pieces = lookup_join(
            fragments, runs, metrics["n_runs"], _RUN_KEYS
        ).selectExpr(
            "file_id",
            "line_no",
            "first_line + lines_before AS position",
            "first_record + records_before[start] AS record_no",
            "text",
            "NOT (open_before[start] OR open_after[start]) AS is_whole",
            "record_no <=> unclosed_no AS is_unclosed",
            "unclosed_no IS NOT NULL AS file_is_cut",
        )

    def closed(self) -> DataFrame:
        """Return each complete ``record``.

        Rows include ``file_id``, the zero-based ``record_no``, the record's first ``line_no`` and ``file_is_cut``.
        """
        record_keys = ["file_id", "record_no", "file_is_cut"]
        unfragmented = self._pieces.filter("is_whole").select(
            *record_keys, "line_no", F.col("text").alias("record")
        )

        record_window = Window.partitionBy(record_keys)
        record_bytes = F.sum(F.octet_length("text")).over(record_window)
        first_position = F.min("position").over(record_window)
        error_message = F.format_string(
            "The record at line %d of %s is too large to hold",
            first_position + 1,
            "file_id",
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "text")))
        reassembled = (
            self._pieces.filter("NOT is_whole AND NOT is_unclosed")
            .withColumn(
                "text",
                F.when(
                    record_bytes > MAX_RECORD_BYTES, F.raise_error(error_message)
                ).otherwise(F.col("text")),
            )
            .groupBy(record_keys)
            .agg(
                F.min_by("line_no", "position"),
                F.array_join(sorted_fragments["text"], "\n"),
            )
        )
        return unfragmented.union(reassembled).withColumn(
            "record", _strip_carriage_return(F.col("record"))
        )

    def unclosed(self) -> DataFrame:
        """Return each ``line`` of the records that have an unclosed quote.

        Rows include ``file_id``, ``line_no`` and the zero-based ``position`` in the file.
        """
        lines = self._pieces.filter("is_unclosed").selectExpr(
            "*", r"posexplode(split(text, '\n')) AS (later, line)"
        )
        return lines.selectExpr(
            "file_id",
            "line_no + later AS line_no",
            "position + later AS position",
            "line",
        )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_id", "block")
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(pc.or_(*key_changes)) + 1), len(batch)]
        ):
            yield _join_run(batch[start:end])


def _join_run(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Concatenate a run's lines into fragments wherever a line ends inside quotes for both initial states."""
    from_outside, from_inside = (
        lines["ends_open"].flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    )
    # Each line either resets the quote state to a constant, preserves it, or toggles it.
    is_reset = np.append(True, from_outside == from_inside)
    toggle_parity = np.append(
        False, np.logical_xor.accumulate(from_outside & ~from_inside)
    )[:, None]
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    reset_states = np.vstack(
        [[False, True], np.column_stack([from_outside, from_outside])]
    )
    in_quotes = reset_states[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity

    starts = np.flatnonzero(~in_quotes[:-1].all(axis=1))
    ends = np.append(starts[1:], len(lines))
    n_completed_records = np.cumsum(~in_quotes, axis=0) - ~in_quotes[0]
    columns = {
        **{name: lines[name].take(starts) for name in ("file_id", "block", "line_no")},
        "run": np.full(len(starts), lines["line_no"][0].as_py()),
        "lines_before": starts,
        "n_lines": ends - starts,
        "text": pc.binary_join(
            pa.ListArray.from_arrays(np.append(starts, len(lines)), lines["line"]), "\n"
        ),
        "is_last": ends == len(lines),
    }
    state_columns = {
        "open_before": in_quotes[starts],
        "open_after": in_quotes[ends],
        "records_before": n_completed_records[starts],
    }
    offsets = np.arange(0, 2 * len(starts) + 1, 2)
    return pa.record_batch(
        columns
        | {
            name: pa.ListArray.from_arrays(offsets, state_columns[name].ravel())
            for name in state_columns
        }
    )


def _resolve_run_states(last_fragments: DataFrame) -> DataFrame:
    """Resolve each run's ``start`` state, ``first_line`` and ``first_record``, and its file's unclosed record number."""
    file_window = Window.partitionBy("file_id")
    preceding_runs = file_window.orderBy("block", "run").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def over_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_runs), F.lit(0))

    from_outside, from_inside = (F.col("open_after")[state] for state in (0, 1))
    reset_offset = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("flips")
    )
    ends_in_quotes = F.col("open_after")[F.col("start")]
    n_records = F.col("records_before")[F.col("start")] + (~ends_in_quotes).cast("int")
    file_ends_in_quotes = F.max_by(ends_in_quotes, F.struct("block", "run")).over(
        file_window
    )
    return (
        last_fragments.withColumn(
            "flips", over_preceding(F.count_if(from_outside & ~from_inside))
        )
        .withColumn(
            "start",
            (
                (
                    over_preceding(F.last(reset_offset, ignorenulls=True))
                    + F.col("flips")
                )
                % 2
            ).cast("int"),
        )
        .select(
            *_RUN_KEYS,
            "start",
            over_preceding(F.sum(F.col("lines_before") + F.col("n_lines"))).alias(
                "first_line"
            ),
            over_preceding(F.sum(n_records)).alias("first_record"),
            F.when(file_ends_in_quotes, F.sum(n_records).over(file_window)).alias(
                "unclosed_no"
            ),
        )
    )
