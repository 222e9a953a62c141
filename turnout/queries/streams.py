"""Run the streaming jobs as backfills: replay a stored table in micro-batches and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from turnout.model.fit import fit_poisson
from turnout.model.forecast import save_model
from turnout.plans.ingest import get_or_create_schedule
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, DataFolder
from turnout.scale.workspace import make_unique_path
from turnout.schemas import SCHEDULE, SESSION_DOCUMENT
from turnout.settings import RunSettings
from turnout.sources.schedule import schedule_table
from turnout.streaming.preparation import prepare_session_stream, read_prepared
from turnout.streaming.schedule import ingest_documents, upsert_sessions
from turnout.streaming.scoring import score_table, score_updates
from turnout.streaming.volume import WeeklyTotals, track_weekly_volume


def stream_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest export files incrementally and return the typed schedule with each session's source line number."""
    output_dir = make_unique_path(spark, "stream")
    lines_df = DataFolder(spark, folder).replay("schedule_documents")
    ingest_documents(
        lines_df,
        f"{output_dir}/schedule",
        f"{output_dir}/quarantine",
        f"{output_dir}/progress",
    ).awaitTermination()
    return (
        schedule_table(spark, f"{output_dir}/schedule")
        .read()
        .selectExpr(*SESSION_DOCUMENT.names, "line_no")
    )


def stream_session_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of late, duplicate and out-of-order updates and return the resulting schedule."""
    data_folder = DataFolder(spark, folder)
    output_dir = make_unique_path(spark, "stream")
    target_table = get_or_create_schedule(
        data_folder.read("class_sessions"), f"{output_dir}/schedule"
    )
    upsert_sessions(
        data_folder.replay("session_updates"),
        f"{output_dir}/schedule",
        f"{output_dir}/progress",
    ).awaitTermination()
    return target_table.read().selectExpr(*SCHEDULE.names, "update_id")


def stream_prepare_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sessions and add features as they arrive, without filtering to a run window."""
    data_folder = DataFolder(spark, folder)
    output_dir = make_unique_path(spark, "stream")
    sessions_df = data_folder.replay("class_sessions")
    prepare_session_stream(
        sessions_df,
        data_folder.controls(),
        f"{output_dir}/prepared",
        f"{output_dir}/progress",
    ).awaitTermination()
    return read_prepared(spark, f"{output_dir}/prepared")


def stream_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain class counts and attendance totals per branch and week as head counts are added or updated."""
    data_folder = DataFolder(spark, folder)
    output_dir = make_unique_path(spark, "stream")
    sessions_df = data_folder.read("class_sessions")
    updates_df = data_folder.replay("session_updates")
    track_weekly_volume(
        sessions_df, updates_df, f"{output_dir}/volume", f"{output_dir}/progress"
    ).awaitTermination()
    return WeeklyTotals(spark, f"{output_dir}/volume").read()


def stream_score_updates(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Fit and save the run's model, then score each incoming head count against it."""
    data_folder = DataFolder(spark, folder)
    output_dir = make_unique_path(spark, "stream")
    save_model(
        fit_poisson(data_folder.model_input(settings).sessions), f"{output_dir}/model"
    )
    updates_df = data_folder.replay("session_updates")
    score_updates(
        updates_df,
        f"{output_dir}/model",
        f"{output_dir}/scores",
        f"{output_dir}/progress",
    ).awaitTermination()
    return score_table(spark, f"{output_dir}/scores").read()
