"""Command-line interface with one subcommand per batch job, plus one that runs any plan."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoal.jobs import mine_conditions as mining
from shoal.jobs.cluster_tracks import cluster_tracks
from shoal.jobs.describe_clusters import rank_genres, run_study
from shoal.jobs.recommend_friends import recommend_friends
from shoal.jobs.sweep_cluster_counts import SUBSET, sweep_cluster_counts
from shoal.operators import genres
from shoal.operators.baskets.itemsets import SupportRule
from shoal.operators.baskets.rules import MIN_SCALED_LIFT
from shoal.operators.clustering.bfr import BfrSettings
from shoal.operators.clustering.nearest import Distance
from shoal.operators.clustering.sweep import CLUSTER_COUNTS
from shoal.operators.clustering.ward import WARD_LEAVES
from shoal.operators.graph import recommend
from shoal.operators.graph.scoring import Ties
from shoal.plans import (
    catalog,
    clustering,
    conditions,
    friends,
    stored_clusters,
    streams,
)
from shoal.session import start_session
from shoal.storage.files import check_paths

PLAN_MODULES = (friends, conditions, catalog, stored_clusters, clustering, streams)


def get_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, logging progress and reports. Exit with code 2 if an input is missing or an output exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoal").setLevel(logging.INFO)
    try:
        options.run(start_session(f"shoal {options.command}"), options)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"{error}\n")


def _recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recommend to each user the non-friends with the most mutual friends."""
    recommend_friends(
        spark,
        options.adjacency,
        options.output,
        options.top,
        Ties(options.ties),
        options.hub_limit,
    )


def _mine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the most frequent condition itemsets and the strongest association rules."""
    paths = options.conditions, options.itemsets_output, options.rules_output
    mining.mine_conditions(
        spark, *paths, options.top, SupportRule.fixed(options.support), options.lift
    )


def _sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare Ward clusterings of a catalog subset at several cluster counts."""
    check_paths(spark, outputs=[options.output] if options.output else [])
    metrics = sweep_cluster_counts(
        spark, options.features, options.tracks, *_get_sweep_args(options)
    )
    if options.output:
        metrics.write.parquet(options.output)


def _cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cluster all tracks with BFR and write the member file."""
    distance = Distance(options.alpha, options.by_variance)
    settings = BfrSettings(options.clusters, options.seed, distance, options.round_size)
    cluster_tracks(
        spark, options.features, options.members_output, settings, options.state
    )


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the most common genres of each cluster in a member file."""
    rank_genres(
        spark,
        options.members,
        options.tracks,
        options.genres,
        options.top,
        options.distinct_members,
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sweep cluster counts, choose k by the elbow method, cluster all tracks and show each cluster's genres."""
    paths = options.features, options.tracks, options.genres, options.members_output
    run_study(
        spark,
        *paths,
        *_get_sweep_args(options),
        BfrSettings(round_size=options.round_size),
    )


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a plan on a directory of Parquet tables and write its result as Parquet."""
    check_paths(spark, [options.data_dir], [options.result])
    kwargs = {"output": options.output} if options.output else {}
    get_plans()[options.name](spark, options.data_dir, **kwargs).write.parquet(
        options.result
    )


def _get_sweep_args(options: argparse.Namespace) -> tuple[range, str, int]:
    return (
        range(options.min_clusters, options.max_clusters + 1),
        options.subset,
        options.ward_leaves,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoal", description="Find what belongs together in large tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *path_args: str) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    def add_sweep_options(add_option: Callable) -> None:
        add_option(
            "--subset",
            default=SUBSET,
            help="the catalog subset on which counts are compared",
        )
        add_option(
            "--min-clusters",
            type=int,
            default=CLUSTER_COUNTS[0],
            help="the lowest count",
        )
        add_option(
            "--max-clusters",
            type=int,
            default=CLUSTER_COUNTS[-1],
            help="the highest count",
        )
        add_option(
            "--ward-leaves",
            type=int,
            default=WARD_LEAVES,
            help="Ward is exact below this many distinct vectors",
        )

    def add_round_size_option(add_option: Callable) -> None:
        add_option(
            "--round-size",
            type=int,
            default=BfrSettings.round_size,
            help="points in the first round of BFR",
        )

    add_option = add_command("recommend", _recommend, "adjacency", "output")
    add_option(
        "-t",
        "--top",
        type=int,
        default=recommend.TOP_N,
        help="recommendations per user",
    )
    add_option(
        "--ties",
        choices=[ties.value for ties in Ties],
        default=Ties.TEXT_DESCENDING.value,
        help="order of ties",
    )
    add_option(
        "--hub-limit", type=int, help="ignore go-betweens with more links than this"
    )

    add_option = add_command(
        "mine", _mine, "conditions", "itemsets_output", "rules_output"
    )
    add_option(
        "-t", "--top", type=int, default=mining.TOP_N, help="sets reported per size"
    )
    add_option(
        "-s",
        "--support",
        type=int,
        default=mining.MIN_SUPPORT,
        help="patients that make a set frequent",
    )
    add_option(
        "-l",
        "--lift",
        type=float,
        default=MIN_SCALED_LIFT,
        help="least scaled lift of a reported rule",
    )

    add_option = add_command("sweep", _sweep, "features", "tracks")
    add_sweep_options(add_option)
    add_option("--output", help="also write the metrics here, as Parquet")

    defaults = BfrSettings()
    add_option = add_command("cluster", _cluster, "features", "members_output")
    add_option(
        "-k", "--clusters", type=int, default=defaults.k, help="number of clusters"
    )
    add_option(
        "--seed", type=int, default=defaults.seed, help="seed of all random choices"
    )
    add_option(
        "--alpha",
        type=float,
        default=defaults.distance.alpha,
        help="standard deviations that count as close",
    )
    add_option(
        "--by-variance",
        action="store_true",
        help="divide differences by the variance, not its root",
    )
    add_round_size_option(add_option)
    add_option("--state", help="save each round here, and continue from what is saved")

    add_option = add_command("describe", _describe, "members", "tracks", "genres")
    add_option("-t", "--top", type=int, default=genres.TOP_N, help="genres per cluster")
    add_option(
        "--distinct-members",
        action="store_true",
        help="count a track once even if a line repeats it",
    )

    add_option = add_command(
        "study", _study, "features", "tracks", "genres", "members_output"
    )
    add_sweep_options(add_option)
    add_round_size_option(add_option)

    _add_plan_subparsers(
        subparsers.add_parser("plan", help=_plan.__doc__, description=_plan.__doc__)
    )
    return parser


def _add_plan_subparsers(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_plan, output=None)
    subparsers = parser.add_subparsers(dest="name", metavar="name", required=True)
    for name, plan in get_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("result", help="where to write the result")
        if "output" in inspect.signature(plan).parameters:
            subparser.add_argument(
                "--output",
                help="keep the plan's own tables, models and state in this folder",
            )
