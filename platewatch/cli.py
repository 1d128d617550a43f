"""Run the restaurant inspection pipeline or a predefined query."""

import argparse
import itertools
import logging
from collections.abc import Callable, Sequence
from functools import partial

from platewatch.catalog import discover_queries
from platewatch.errors import PlatewatchError, SettingsError
from platewatch.incremental.gold import IncrementalLake
from platewatch.plans import bronze
from platewatch.plans.lake import TABLES, Lake
from platewatch.plans.publish import LAYERS, PUBLISHED_TABLES, PublishTarget, publish
from platewatch.plans.reports import build_reports
from platewatch.plans.run import (
    AUDIT_STAGE,
    STAGES_AFTER_INGEST,
    all_stages,
    resume,
    run_stages,
)
from platewatch.plans.silver import build_silver
from platewatch.session import build_session
from platewatch.sources.csv_tables import read_csv_validated
from platewatch.sources.endpoint import (
    DEFAULT_CONNECTIONS,
    DEFAULT_PAGE_SIZE,
    PagedDownload,
)
from platewatch.sources.paging import HttpEndpoint
from platewatch.storage import files

logger = logging.getLogger("platewatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except PlatewatchError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(arguments: argparse.Namespace) -> None:
    needs_source = arguments.only in (None, "ingest")
    stages = (
        all_stages(_build_ingest_step(arguments))
        if needs_source
        else STAGES_AFTER_INGEST
    )
    lake = Lake(build_session(), arguments.lake)
    _validate_source_outside_bronze(
        lake, arguments.request_log or arguments.parquet or arguments.csv
    )
    target = (
        None
        if arguments.publish_to is None
        else _build_target(lake, arguments.publish_to, arguments)
    )
    stages = [*stages, AUDIT_STAGE] if arguments.audit else stages
    stages = [stage for stage in stages if arguments.only in (None, stage.name)]
    silver_step = partial(build_silver, strict_scores=arguments.strict_scores)
    run_stages(
        lake,
        [
            stage._replace(build=silver_step) if stage.name == "silver" else stage
            for stage in stages
        ],
    )
    if target:
        built_layers = {
            TABLES[table].layer
            for stage in stages
            for table in stage.outputs
            if table in PUBLISHED_TABLES
        }
        publish(lake, target, built_layers)


def _build_target(
    lake: Lake, root: str, arguments: argparse.Namespace
) -> PublishTarget:
    return PublishTarget(
        lake.spark,
        root,
        **{layer: getattr(arguments, f"{layer}_location") for layer in LAYERS},
    )


def _build_ingest_step(arguments: argparse.Namespace) -> Callable[[Lake], object]:
    if arguments.endpoint:
        download = PagedDownload(
            HttpEndpoint(arguments.endpoint), arguments.page_size, arguments.connections
        )
        return lambda lake: bronze.land_downloads(
            lake, download.request_log(lake.spark)
        )
    if arguments.request_log:
        return lambda lake: bronze.land_downloads(
            lake, lake.spark.read.parquet(arguments.request_log)
        )
    if arguments.parquet:
        return lambda lake: bronze.ingest_files(
            lake, lake.spark.read.parquet(arguments.parquet)
        )
    if arguments.csv:
        return lambda lake: bronze.land_table(
            lake, read_csv_validated(lake.spark, arguments.csv)
        )
    if arguments.csv_folder:
        return partial(bronze.land_csv_folder, folder=arguments.csv_folder)
    raise SettingsError(
        "Ingesting needs one of --endpoint, --request-log, --parquet, --csv and --csv-folder"
    )


def _validate_source_outside_bronze(lake: Lake, source_path: str | None) -> None:
    if source_path and files.lies_within(lake.spark, source_path, lake.path("raw")):
        raise SettingsError(
            f"Ingesting would overwrite its own source at {source_path}"
        )


def _resume(arguments: argparse.Namespace) -> None:
    resume(Lake(build_session(), arguments.lake), arguments.audit)


def _refresh(arguments: argparse.Namespace) -> None:
    lake = IncrementalLake(build_session(), arguments.lake)
    target = (
        None
        if arguments.publish_to is None
        else PublishTarget(lake.spark, arguments.publish_to)
    )
    if arguments.snapshot:
        lake.create(lake.spark.read.parquet(arguments.snapshot))
    lake.finish_load()
    if arguments.updates:
        lake.merge(lake.spark.read.parquet(arguments.updates))
    build_reports(lake)
    if target:
        publish(lake, target, ["gold"])


def _publish(arguments: argparse.Namespace) -> None:
    lake = Lake(build_session(), arguments.lake)
    publish(
        lake, _build_target(lake, arguments.to, arguments), arguments.layer or LAYERS
    )


def _run_query(arguments: argparse.Namespace) -> None:
    query = discover_queries().get(arguments.name)
    if query is None:
        raise SettingsError(
            f"There is no query called {arguments.name}. The list command shows them all."
        )
    result = query(build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    run_cmd = add_command(
        "run",
        _run,
        "ingest, profile, build Silver, Gold and the reports, and audit them",
    )
    resume_cmd = add_command(
        "resume", _resume, "finish a stopped run without ingesting again"
    )
    publish_cmd = add_command(
        "publish", _publish, "copy Bronze, Silver and Gold to another storage"
    )
    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "merge daily batches into a maintained Gold, and redo its reports",
    )
    for subparser in (run_cmd, resume_cmd, publish_cmd, refresh_cmd):
        subparser.add_argument(
            "--lake", required=True, help="folder or URI that holds the layers"
        )

    source = run_cmd.add_mutually_exclusive_group()
    source.add_argument(
        "--endpoint", help="URL of a JSON endpoint that takes $limit and $offset"
    )
    source.add_argument(
        "--request-log", help="Parquet log of paged downloads made earlier"
    )
    source.add_argument("--parquet", help="Parquet table of raw citations")
    source.add_argument(
        "--csv",
        help="CSV file or folder of raw citations, with one header; a damaged file stops all",
    )
    source.add_argument(
        "--csv-folder",
        help="CSV downloads with differing headers; damaged files are quarantined",
    )
    run_cmd.add_argument(
        "--page-size",
        type=int,
        default=DEFAULT_PAGE_SIZE,
        help="records in one request",
    )
    run_cmd.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="requests at one time",
    )
    stage_names = [
        "ingest",
        *[stage.name for stage in (*STAGES_AFTER_INGEST, AUDIT_STAGE)],
    ]
    run_cmd.add_argument("--only", choices=stage_names, help="run just this stage")
    run_cmd.add_argument(
        "--strict-scores", action="store_true", help="fail on a score with a fraction"
    )
    for subparser in (run_cmd, resume_cmd):
        subparser.add_argument(
            "--no-audit",
            dest="audit",
            action="store_false",
            help="leave out the audit stage",
        )
    run_cmd.add_argument(
        "--publish-to",
        help="folder or URI to publish the layers to that this run built",
    )
    publish_cmd.add_argument("--to", required=True, help="folder or URI to publish to")
    publish_cmd.add_argument(
        "--layer",
        choices=LAYERS,
        action="append",
        help="publish just this layer; may be repeated",
    )
    for subparser, layer in itertools.product((run_cmd, publish_cmd), LAYERS):
        subparser.add_argument(
            f"--{layer}-location",
            default=layer,
            help="its folder in the target, or a URI",
        )

    refresh_cmd.add_argument(
        "--snapshot",
        help="Parquet table of raw citations to create the lake from, once",
    )
    refresh_cmd.add_argument("--updates", help="Parquet table of whole daily batches")
    refresh_cmd.add_argument("--publish-to", help="folder or URI to publish Gold to")

    query_cmd = add_command(
        "query", _run_query, "run one query over a folder of raw tables"
    )
    query_cmd.add_argument("name")
    query_cmd.add_argument(
        "--data", required=True, help="folder or URI of the raw tables"
    )
    query_cmd.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    add_command("list", _list_queries, "list the queries")
    return parser
