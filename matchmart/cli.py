"""The command line: load CSV feeds, publish the layers, and query what is stored."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from matchmart.jobs import dashboard, extract, screening, staging
from matchmart.jobs.refresh import RefreshRefused, refresh_layer
from matchmart.jobs.stored_layers import StoredLayers, open_layer
from matchmart.jobs.version_changes import compare_versions
from matchmart.plans.layers import LAYERS
from matchmart.reports import published
from matchmart.session import build_session
from matchmart.sources.csv_dialect import FaultyCsv
from matchmart.sources.tables import TableFolder
from matchmart.sources.versions import NotPublished, VersionedFolder

log = logging.getLogger("matchmart")

QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "analytics",
    "networks",
    "models",
    "streaming",
    "jobs",
    "recipes",
)


def discover_queries(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Every function that answers a question from a session and a folder of feeds, by name."""
    modules = [import_module(f"matchmart.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage and screen the CSV feeds, and publish both layers and the dashboard."""
    return dashboard.csv_to_dashboard(spark, args.csv_dir, args.output_dir)


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the four staging tables from CSV."""
    return staging.stage_feeds(spark, args.csv_dir, args.output_dir)


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the staged rows that would make a refresh fail."""
    staged = open_layer(spark, args.output_dir, "staging")
    return screening.screen_feeds(spark, staged.path, args.output_dir)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild one layer, and publish it if it is valid."""
    feeds = open_layer(spark, args.output_dir, args.source)
    refresh = refresh_layer(spark, LAYERS[args.layer], feeds.path, args.output_dir)
    refresh.require_published()
    return refresh.report()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a standing report from the published layers."""
    layer, answer = published.REPORTS[args.name]
    return answer(open_layer(spark, args.output_dir, layer))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the published tables, named like dwh.dim_team."""
    return StoredLayers(spark, args.output_dir).sql(args.statement)


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the rows that differ between two versions of a layer, by default the last two."""
    history = VersionedFolder(spark, f"{args.output_dir}/{args.layer}").history()
    numbers = args.versions or (len(history) - 1, len(history))
    if not all(1 <= number <= len(history) for number in numbers):
        raise NotPublished(
            f"The layer {args.layer} has only {len(history)} published versions."
        )
    before, after = (history[number - 1] for number in numbers)
    return compare_versions(
        LAYERS[args.layer], before, after, TableFolder(spark, args.changes_dir)
    )


def _sample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a share of the staged matches as smaller feeds, for trial runs."""
    staged = open_layer(spark, args.output_dir, "staging")
    drawn = extract.sample_matches(spark, staged.path, args.output_dir, args.fraction)
    return published.table_counts(drawn)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an audit, an analysis or a model over a folder of feeds."""
    feed_dir = (
        open_layer(spark, args.folder, args.source).path if args.source else args.folder
    )
    return discover_queries()[args.name](spark, feed_dir)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a live table up to date with the files that have arrived since its last run."""
    return discover_queries(["streaming"])[args.name](
        spark, args.feed_dir, args.location
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *positional: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        about = handler.__doc__
        sub = commands.add_parser(name, help=about, description=about)
        sub.set_defaults(handler=handler)
        for argument in positional:
            sub.add_argument(argument)
        sub.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        sub.add_argument(
            "--save", metavar="PATH", help="write the whole result there as Parquet"
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        return sub

    command(_run, "csv_dir", "output_dir")
    command(_stage, "csv_dir", "output_dir")
    command(_screen, "output_dir")
    refresh = command(_refresh, "output_dir")
    refresh.add_argument("layer", choices=LAYERS)
    refresh.add_argument(
        "--source", choices=("staging", "screened"), default="screened"
    )
    command(_report, "output_dir").add_argument("name", choices=published.REPORTS)
    command(_sql, "output_dir", "statement")
    diff = command(_diff, "output_dir", "changes_dir")
    diff.add_argument("--layer", choices=LAYERS, default="dwh")
    diff.add_argument(
        "--versions", nargs=2, type=int, metavar="N", help="counted from 1"
    )
    command(_sample, "output_dir").add_argument("--fraction", type=float, default=0.1)
    query = command(_query, "folder")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "--source",
        choices=("staging", "screened", "extract"),
        help="the folder is an output location; read the feeds that it has published there",
    )
    stream = command(_stream, "feed_dir", "location")
    stream.add_argument("name", choices=discover_queries(["streaming"]))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if its input is missing or a layer is refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except (FileNotFoundError, FaultyCsv, NotPublished, RefreshRefused) as refusal:
        log.error("%s", refusal)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0
