"""Command-line interface with one subcommand for each service and job of the news store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from newsloom.plans.catalog import QUERIES
from newsloom.session import build_session
from newsloom.settings import load_settings
from newsloom.store import CONSUMERS, MODELS, SIDE_TABLES, NewsStore

logger = logging.getLogger(__name__)

INTERRUPTED = 130
SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Exceptions propagate so that the scheduler sees the failure."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(arguments.pop("log_level"))
    config, clock, output, job = map(
        arguments.pop, ("config", "clock", "output", "job")
    )
    try:
        if job is run_query:
            result = run_query(**arguments)
        else:
            result = job(_open_store(config, clock), **arguments)
        _output_result(result, output)
    except KeyboardInterrupt:
        logger.info("stopped by an interrupt")
        return INTERRUPTED
    return 0


def run_query(name: str, data_dir: str) -> DataFrame:
    """Run a ready-made query on a folder of datasets; needs no settings."""
    return QUERIES[name](build_session(name), data_dir)


def _open_store(config: str, clock: datetime | None) -> NewsStore:
    settings = load_settings(config)
    settings = replace(settings, clock=clock or settings.clock)
    return NewsStore(build_session(settings.name, settings.spark), settings)


def _output_result(result: DataFrame | list[str] | None, output: str | None) -> None:
    if not isinstance(result, DataFrame):
        for line in result or ():
            print(line)
    elif output:
        result.write.parquet(output, compression="zstd")
    else:
        result.show(SHOWN_ROWS, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parse_datetime = datetime.fromisoformat
    parse_date = date.fromisoformat
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", default="newsloom.toml", help="settings file (%(default)s)"
    )
    common.add_argument(
        "--clock", type=parse_datetime, help="act as of this time instead of now"
    )
    common.add_argument(
        "--output", help="write the resulting rows to this new Parquet folder"
    )
    common.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )

    parser = argparse.ArgumentParser(
        prog="newsloom", description="Run a news store on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        """Register a subcommand. Arguments map to job parameters; omitted ones use its defaults."""
        summary = job.__doc__.partition("\n")[0]
        subparser = commands.add_parser(
            name,
            parents=[common],
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        return subparser

    ingest = add_command("ingest", NewsStore.ingest)
    ingest.add_argument(
        "--verbatim", action="store_true", help="keep fields as the text sent"
    )
    consume = add_command("consume", NewsStore.consume)
    consume.add_argument("name", choices=CONSUMERS)
    consume.add_argument(
        "--model-path", help="the saved model that suggest_category applies"
    )
    services = add_command("serve", NewsStore.serve), add_command(
        "ingest-cells", NewsStore.ingest_cells
    )
    for stream_parser in (ingest, consume, *services):
        stream_parser.add_argument(
            "--once", action="store_true", help="stop at the topic's present end"
        )
    add_command("load", NewsStore.load).add_argument("dump")
    add_command("import-history", NewsStore.import_history).add_argument("path")
    add_command("import-hot", NewsStore.import_hot).add_argument("path")
    add_command("import-cells", NewsStore.import_cells).add_argument("path")
    add_command("migrate", NewsStore.migrate).add_argument("path")

    lookup = add_command("get", NewsStore.get)
    lookup.add_argument("article_id")
    lookup.add_argument("--category")
    add_command("recent", NewsStore.recent).add_argument("--limit", type=int)
    add_command("scan", NewsStore.hot_articles)
    cells = add_command("cells", NewsStore.cells)
    cells.add_argument("article_id")
    cells.add_argument(
        "--latest", action="store_true", help="one row of the newest values"
    )
    add_command("show", NewsStore.show).add_argument("table", choices=SIDE_TABLES)
    add_command("metrics", NewsStore.metrics)

    add_command("maintain", NewsStore.maintain)
    add_command("compact", NewsStore.compact)
    batch = add_command("batch", NewsStore.batch)
    batch.add_argument("--start", type=parse_datetime)
    batch.add_argument("--end", type=parse_datetime)
    add_command("purge", NewsStore.purge)
    for range_parser in (
        add_command("tier", NewsStore.tier),
        add_command("enrich", NewsStore.enrich),
    ):
        range_parser.add_argument(
            "--first-day", type=parse_date, help="earliest day of publication to take"
        )
        range_parser.add_argument(
            "--last-day", type=parse_date, help="latest day of publication to take"
        )
    add_command("restore", NewsStore.restore)
    add_command("refresh-view", NewsStore.refresh_view)
    add_command("export", NewsStore.export).add_argument("path")
    add_command("unused", NewsStore.unused_folders)

    add_command("reconcile", NewsStore.reconcile)
    add_command("repair-hot", NewsStore.repair_hot)
    add_command("drop-replays", NewsStore.drop_replays)
    add_command("backfill", NewsStore.backfill).add_argument("dump")
    add_command("replay-quarantine", NewsStore.replay_quarantine)

    learn = add_command("learn", NewsStore.learn)
    for model_parser in (learn, add_command("apply", NewsStore.apply)):
        model_parser.add_argument("kind", choices=MODELS)
        model_parser.add_argument("model_path")
    learn.add_argument(
        "--judgements", help="Parquet of id and sentiment, to learn sentiment from"
    )

    query = add_command("query", run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    return parser
