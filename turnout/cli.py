"""Run the library's jobs from a shell or a scheduler."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout import schemas
from turnout.errors import SettingsError, TurnoutError
from turnout.operators.clashes import schedule_clashes
from turnout.operators.validation import validate_schedule
from turnout.plans import ingest, report_job
from turnout.plans.report_job import Locations, PublishMode
from turnout.session import build_session
from turnout.settings import Resampling, RunSettings, RunWindow, WeekMode
from turnout.sources.export import export_report
from turnout.sources.inputs import Source
from turnout.sources.report_store import ReportStore
from turnout.sources.schedule import schedule_table
from turnout.sources.snapshots import publish
from turnout.sources.streams import read_file_stream
from turnout.sources.version_history import VersionHistory
from turnout.streaming import preparation, schedule, scoring, volume

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
JobHandler = Callable[[SparkSession, Arguments], None]

OPTIONS = {
    "schedule": {
        "required": True,
        "help": "the sessions: plain files or a maintained schedule table",
    },
    "catalog": {"required": True, "help": "the class catalogue"},
    "rules": {"required": True, "help": "the exclusion patterns"},
    "holidays": {"help": "the days off (default: US federal holidays)"},
    "format": {
        "default": "parquet",
        "help": "the Spark data source of the inputs (default: parquet)",
    },
    "option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "a reader option",
    },
    "located-by": {
        "help": "the reader option that names a table, such as collection (default: inputs are paths)"
    },
    "store-fields": {
        "action": "store_true",
        "help": "the inputs have the document store's field names",
    },
    "output": {"required": True, "help": "where the job writes"},
    "documents": {
        "help": "the folder in which readers get the published weeks as JSON lines (default: none)"
    },
    "store-notation": {
        "action": "store_true",
        "help": "ids, numbers and times may be in the store's wrappers",
    },
    "only-weeks": {
        "nargs": "+",
        "help": "the weeks to export, as yyyyww (default: all)",
    },
    "run-date": {"required": True, "help": "last day of the window, as yyyyMMdd"},
    "run-dates": {
        "required": True,
        "nargs": "+",
        "help": "the missed run dates, as yyyyMMdd",
    },
    "week-keys": {
        "required": True,
        "nargs": "+",
        "help": "the weeks to republish, as yyyyww",
    },
    "weeks": {
        "type": int,
        "default": RunWindow.weeks,
        "help": "length of the window (default: %(default)s)",
    },
    "week-mode": {
        "type": WeekMode,
        "choices": list(WeekMode),
        "default": WeekMode.CALENDAR,
    },
    "mode": {
        "type": PublishMode,
        "choices": list(PublishMode),
        "required": True,
        "help": "what to replace",
    },
    "resamples": {
        "type": int,
        "default": Resampling.replicates,
        "help": "0 fits once (default: %(default)s)",
    },
    "seed": {"type": int, "default": Resampling.seed},
    "lines": {
        "required": True,
        "help": "an export: a table of line_no and line_text, or files in the format text",
    },
    "updates": {
        "required": True,
        "help": "whole session versions with saved_at and update_id",
    },
    "table": {"required": True, "help": "the maintained schedule table"},
    "history": {
        "required": True,
        "help": "the table with every version of every session",
    },
    "as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a time of the store's clock, in ISO form",
    },
    "quarantine": {"required": True, "help": "the table for lines that cannot be read"},
    "report": {
        "required": True,
        "help": "a published report: the folder 'report' in a report job's output",
    },
    "stored": {"required": True, "help": "a report kept as plain files"},
    "model": {"required": True, "help": "a saved model"},
    "arrivals": {"required": True, "help": "the folder in which new files arrive"},
    "progress": {
        "required": True,
        "help": "the folder in which the stream keeps its place",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "files-per-batch": {"type": int, "default": 1_000},
    "name": {
        "required": True,
        "help": "a function of turnout.queries, such as history.instructor_ranking",
    },
    "data": {
        "required": True,
        "help": "a folder with the input tables as <name>.parquet",
    },
}
SOURCE_OPTIONS = "format option located-by store-fields"
INPUT_OPTIONS = f"schedule catalog rules holidays {SOURCE_OPTIONS}"
MODEL_OPTIONS = "weeks week-mode resamples seed"
STREAM_OPTIONS = "arrivals progress every files-per-batch format"

COMMANDS: dict[str, tuple[JobHandler, list[str]]] = {}


def command(options: str) -> Callable[[JobHandler], JobHandler]:
    """Register a function as a subcommand with the given options. Its docstring becomes the help text."""

    def register(job: JobHandler) -> JobHandler:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options.split())
        return job

    return register


def _build_source(args: Arguments) -> Source:
    if "option" not in args:
        return Source(args.format)
    return Source(args.format, dict(args.option), args.located_by, args.store_fields)


def _build_locations(args: Arguments, schedule_location: str) -> Locations:
    documents_dir = getattr(args, "documents", None)
    return Locations(
        schedule_location,
        args.catalog,
        args.rules,
        args.output,
        args.holidays,
        _build_source(args),
        documents_dir,
    )


def _build_settings(args: Arguments, run_date: str) -> RunSettings:
    max_tries = max(Resampling.max_tries, 200 * args.resamples)
    resampling = (
        Resampling(args.resamples, args.seed, max_tries=max_tries)
        if args.resamples
        else None
    )
    return RunSettings(
        RunWindow(run_date, args.weeks), args.week_mode, resampling=resampling
    )


def _read_input_stream(
    spark: SparkSession, args: Arguments, schema: StructType
) -> DataFrame:
    return read_file_stream(
        spark, args.arrivals, schema, args.files_per_batch, args.format
    )


@command(f"run-date mode {INPUT_OPTIONS} output documents {MODEL_OPTIONS}")
def report(spark: SparkSession, args: Arguments) -> None:
    """Fit the model on a run window and overwrite the full report or the run date's week."""
    report_job.run_report(
        spark,
        _build_locations(args, args.schedule),
        _build_settings(args, args.run_date),
        args.mode,
    )


@command(f"run-dates {INPUT_OPTIONS} output documents {MODEL_OPTIONS}")
def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Backfill missed weekly runs, skipping those already published."""
    report_job.catch_up(
        spark,
        _build_locations(args, args.schedule),
        _build_settings(args, args.run_dates[0]),
        args.run_dates,
    )


@command(f"run-date week-keys {INPUT_OPTIONS} output documents {MODEL_OPTIONS}")
def refresh_weeks(spark: SparkSession, args: Arguments) -> None:
    """Republish selected weeks of a run window, such as those affected by late-arriving updates."""
    report_job.refresh_weeks(
        spark,
        _build_locations(args, args.schedule),
        _build_settings(args, args.run_date),
        args.week_keys,
    )


@command(f"stored {SOURCE_OPTIONS} report")
def adopt_report(spark: SparkSession, args: Arguments) -> None:
    """Import an existing report into the report store so that its weeks can be refreshed."""
    ReportStore(spark, args.report).write_report_full(
        _build_source(args).read(spark, args.stored, schemas.REPORT)
    )


@command("report output only-weeks")
def export(spark: SparkSession, args: Arguments) -> None:
    """Export a published report as JSON documents."""
    export_report(
        ReportStore.existing(spark, args.report).read(), args.output, args.only_weeks
    )


@command(f"run-date weeks {INPUT_OPTIONS} output")
def fit(spark: SparkSession, args: Arguments) -> None:
    """Fit the model once and save it for scoring incoming head counts."""
    settings = RunSettings(RunWindow(args.run_date, args.weeks))
    report_job.publish_model(spark, _build_locations(args, args.schedule), settings)


@command(f"schedule {SOURCE_OPTIONS} output")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Validate a schedule and write its data quality issues to a table."""
    publish(
        validate_schedule(_build_source(args).read_schedule(spark, args.schedule)),
        args.output,
    )


@command(f"lines {SOURCE_OPTIONS} store-notation table quarantine")
def load_documents(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the schedule table with the sessions from an export."""
    lines_df = _build_source(args).read_lines(spark, args.lines)
    ingest.load_documents(lines_df, args.table, args.quarantine, args.store_notation)


@command(f"schedule updates {SOURCE_OPTIONS} table")
def merge_updates(spark: SparkSession, args: Arguments) -> None:
    """Upsert session versions into the schedule table, which is initialized from the given schedule."""
    sessions_df = _build_source(args).read(spark, args.schedule, schemas.SCHEDULE)
    updates_df = _build_source(args).read(spark, args.updates, schemas.SESSION_UPDATES)
    ingest.merge_session_updates(sessions_df, updates_df, args.table)


@command(f"schedule updates {SOURCE_OPTIONS} history")
def load_history(spark: SparkSession, args: Arguments) -> None:
    """Add session versions to the history table, which is initialized from the given schedule."""
    sessions_df = _build_source(args).read(spark, args.schedule, schemas.SCHEDULE)
    updates_df = _build_source(args).read(spark, args.updates, schemas.SESSION_UPDATES)
    ingest.load_history(sessions_df, updates_df, args.history)


@command("history as-of table")
def restore_schedule(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a schedule table with a point-in-time snapshot from the history table."""
    ingest.restore_schedule(VersionHistory(spark, args.history), args.as_of, args.table)


@command(f"schedule catalog {SOURCE_OPTIONS} output table")
def unify_spellings(spark: SparkSession, args: Arguments) -> None:
    """Write the spelling variants of all names and overwrite a schedule table with a canonicalized copy."""
    catalog_df = _build_source(args).read(spark, args.catalog, schemas.CATALOG)
    ingest.unify_spellings(
        _build_source(args).read_schedule(spark, args.schedule),
        catalog_df,
        args.output,
        args.table,
    )


@command(f"schedule {SOURCE_OPTIONS} output")
def find_clashes(spark: SparkSession, args: Arguments) -> None:
    """Write overlapping sessions that share a room or an instructor to a table."""
    publish(
        schedule_clashes(_build_source(args).read_schedule(spark, args.schedule)),
        args.output,
    )


@command("table")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact streamed changes into the schedule table and repartition it based on its size."""
    schedule_table(spark, args.table).compact()


@command(f"{STREAM_OPTIONS} table quarantine")
def stream_documents(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming exports (tables of lines, raw text or JSON files) into the schedule table."""
    if args.format in ("text", "json"):
        lines_df = read_file_stream(
            spark,
            args.arrivals,
            schemas.build_schema(value=schemas.STRING),
            args.files_per_batch,
            "text",
        )
    else:
        lines_df = _read_input_stream(spark, args, schemas.DOCUMENT_LINES)
    schedule.ingest_documents(
        lines_df, args.table, args.quarantine, args.progress, args.every
    ).awaitTermination()


@command(f"{STREAM_OPTIONS} table")
def stream_updates(spark: SparkSession, args: Arguments) -> None:
    """Upsert a stream of session versions into the schedule table."""
    updates_df = _read_input_stream(spark, args, schemas.SESSION_UPDATES)
    schedule.upsert_sessions(
        updates_df, args.table, args.progress, args.every
    ).awaitTermination()


@command(f"{STREAM_OPTIONS} catalog rules holidays week-mode output")
def stream_prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean incoming sessions and append them to a table."""
    sessions_df = _read_input_stream(spark, args, schemas.SESSION_DOCUMENT)
    controls = _build_locations(args, args.arrivals).controls(spark)
    stream = preparation.prepare_session_stream(
        sessions_df, controls, args.output, args.progress, args.every, args.week_mode
    )
    stream.awaitTermination()


@command(f"{STREAM_OPTIONS} schedule output")
def stream_volume(spark: SparkSession, args: Arguments) -> None:
    """Maintain weekly totals per branch from a stream of session versions."""
    sessions_df = _build_source(args).read_schedule(spark, args.schedule)
    updates_df = _read_input_stream(spark, args, schemas.SESSION_UPDATES)
    volume.track_weekly_volume(
        sessions_df, updates_df, args.output, args.progress, args.every
    ).awaitTermination()


@command(f"{STREAM_OPTIONS} model output")
def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score incoming head counts against a saved model."""
    updates_df = _read_input_stream(spark, args, schemas.SESSION_UPDATES)
    scoring.score_updates(
        updates_df, args.model, args.output, args.progress, args.every
    ).awaitTermination()


@command("name data output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and write the result as Parquet. The output directory must not exist."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"turnout.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise SettingsError(f"there is no query {args.name}") from error
    query_fn(spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 if the job raises a ``TurnoutError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("turnout").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except TurnoutError as error:
        log.error("%s", error)
        return 1
    return 0
