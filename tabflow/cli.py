"""The batch jobs and the workbook watcher as commands: ``python -m tabflow <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabflow.datasets import DATASETS_BY_NAME, CHARTED_DATASETS, DATASETS
from tabflow.errors import BrokenExportError, DataError
from tabflow.operators.slices import ALL, Selection
from tabflow.plans import charts, editions, extract, flows, summary, workbooks
from tabflow.plans.published_charts import PublishedCharts
from tabflow.runtime import materialise
from tabflow.session import build_session
from tabflow.sources.decoding import TabChoice
from tabflow.sources.quarantine import quarantine
from tabflow.sources.replacement import roll_back
from tabflow.sources.tables import TABLE_NAME_TEMPLATE, read_fact_tables, read_table
from tabflow.sources.workbooks import DATA_TABS
from tabflow.streaming.sheets import workbook_job

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], object]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode a folder of workbooks into one grid table."""
    workbooks.ingest_folder(spark, args.source, args.output, TabChoice(args.tab))


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract facts from a folder of workbooks, one .xlsx file or a .parquet table of rows."""
    datasets = [
        DATASETS_BY_NAME[name] for name in dict.fromkeys(args.dataset or [])
    ] or DATASETS
    options = {"trim": not args.no_trim, "published": args.published}
    tabs = DATA_TABS if args.tab is None else TabChoice(args.tab)
    locations = (args.source, args.output)
    if args.source.endswith(".parquet"):
        extract.extract_sheets(
            spark, *locations, datasets, strict=args.strict, **options
        )
    elif args.source.endswith(".xlsx"):
        if len(datasets) != 1:
            raise SystemExit("A single workbook needs exactly one --dataset")
        workbooks.extract_workbook(spark, *locations, datasets[0], tabs=tabs, **options)
    else:
        manifest = (
            workbooks.read_manifest(spark, args.manifest) if args.manifest else None
        )
        workbooks.extract_folder(
            spark,
            *locations,
            datasets,
            manifest=manifest,
            tabs=tabs,
            strict=args.strict,
            **options,
        )


def _summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Total a folder of fact tables, or of fact CSV files, per release, dataset and year."""
    if args.files:
        summary.summarise_files(spark, args.source, args.output)
    else:
        summary.summarise_tables(spark, args.source, args.output, args.names)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save what can be saved of the malformed records in a folder of fact CSV files."""
    summary.recover_records(spark, args.source, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild facts, summary and charts from a folder of workbooks, as one edition."""
    manifest = workbooks.read_manifest(spark, args.manifest) if args.manifest else None
    editions.publish_edition(
        spark, args.source, args.output, manifest=manifest, strict=args.strict
    )


def _flows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, check and export the flow graphs of one fact table, or of a folder of files."""
    options = {"drop_totals": not args.keep_totals, "strict": args.strict}
    if args.files:
        flows.chart_fact_files(spark, args.source, args.output, **options)
    else:
        flows.build_flows(
            spark, args.source, DATASETS_BY_NAME[args.dataset], args.output, **options
        )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring each publisher's exported charts up to date with a folder of tables."""
    tables = read_fact_tables(spark, args.source, CHARTED_DATASETS)
    PublishedCharts(spark, args.output).refresh(
        tables, read_table(spark, args.source, "releases")
    )


def _charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work out what the charts of exported links show, for one choice or for all."""
    chosen = args.province or args.year
    selection = Selection(args.province or ALL, args.year or ALL) if chosen else None
    charts.render_charts(spark, args.source, args.output, selection)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the workbooks that have arrived in a folder since the last run."""
    job = workbook_job(spark, args.source, args.output)
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw the last run that replaced tables in an output folder, and bring those back."""
    try:
        logger.info("Brought back %s", ", ".join(roll_back(spark, args.output)))
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the nodes, links and colours in an export of flow graphs belong together."""
    audit = materialise(flows.audit_export(spark, args.output))
    BrokenExportError.raise_for(audit.filter("NOT is_whole"), "graphs are not whole")
    logger.info("All %d graphs are whole", audit.count())


def _tab(text: str) -> str | int:
    return int(text) if text.isdecimal() else text


def _location(text: str) -> str:
    return text.rstrip("/")


def build_parser() -> argparse.ArgumentParser:
    """The command line's grammar. Every job takes a source and an output location."""
    parser = argparse.ArgumentParser(prog="tabflow")
    parser.add_argument(
        "--master", help="Spark master URL; by default the configured one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, has_source: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        if has_source:
            command.add_argument("source", type=_location)
        command.add_argument("output", type=_location)
        command.set_defaults(run=run)
        return command

    add(_ingest).add_argument(
        "--tab", type=_tab, help="name or position from 0; default: all"
    )

    command = add(_extract)
    command.add_argument(
        "--dataset", action="append", choices=DATASETS_BY_NAME, help="default: all"
    )
    command.add_argument(
        "--tab", type=_tab, help="name or position from 0; default: the usual"
    )
    command.add_argument(
        "--no-trim", action="store_true", help="keep rows below the grand total"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a rejected sheet"
    )
    manifest = {"help": "a table of path, release_id, dataset and workbook_id"}
    command.add_argument("--manifest", **manifest)
    command.add_argument(
        "--published", action="store_true", help="write the published layout"
    )

    files = {"action": "store_true", "help": "read <release_id>_<dataset>.csv files"}
    source = add(_summarise).add_mutually_exclusive_group()
    source.add_argument("--files", **files)
    source.add_argument(
        "--names", default=TABLE_NAME_TEMPLATE, help="table names, {} being the dataset"
    )

    add(_recover)

    command = add(_publish)
    command.add_argument("--manifest", **manifest)
    command.add_argument(
        "--strict", action="store_true", help="fail on a bad sheet or graph"
    )

    command = add(_flows)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--dataset", choices=[kind.name for kind in CHARTED_DATASETS])
    source.add_argument("--files", **files)
    command.add_argument(
        "--keep-totals", action="store_true", help="chart subtotal rows too"
    )
    command.add_argument("--strict", action="store_true", help="fail on a mismatch")

    add(_refresh)
    add(_rollback, has_source=False)
    add(_verify, has_source=False)

    command = add(_charts)
    command.add_argument("--province", help=f"a province, or {ALL}")
    command.add_argument("--year", help=f"a year, or {ALL}")

    add(_watch).add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if it refused its data.

    All rows that a strict run refuses are then listed in ``quarantine/refusals.json``.
    """
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabflow").setLevel(logging.INFO)
    try:
        args.run(build_session(master=args.master), args)
    except DataError as error:
        logger.error("%s", error)
        if error.problems is not None:
            quarantine(error.problems, args.output, "refusals")
        return 1
    return 0
