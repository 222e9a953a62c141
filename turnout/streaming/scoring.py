"""Score streaming head count updates against a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.model.design import BASE_MODEL
from turnout.model.forecast import load_model, predict
from turnout.operators.cleaning import counted_sessions
from turnout.operators.features import add_calendar_keys, add_time_slots
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, LONG, STRING, build_schema
from turnout.sources.snapshots import SnapshotTable
from turnout.streaming.runner import start

SCORES_SCHEMA = build_schema(
    update_id=LONG,
    session_id=STRING,
    head_count=DOUBLE,
    basis=STRING,
    expected=DOUBLE,
    residual=DOUBLE,
)


def score_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the scores table stored at ``path``."""
    return SnapshotTable(spark, path, SCORES_SCHEMA)


def score_updates(
    updates_df: DataFrame,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one score per active, counted session version to the table at ``output_path``.

    Updates can be redelivered arbitrarily late, so each batch is deduplicated against the output table and the stream
    stays stateless. Only IDs within the batch's range are read, which lets Parquet statistics skip older data.
    """
    model = load_model(updates_df.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output_table = score_table(batch_df.sparkSession, output_path)
        min_id, max_id = batch_df.selectExpr("min(update_id)", "max(update_id)").first()
        existing_df = output_table.read().filter(
            F.col("update_id").between(min_id, max_id)
        )
        unscored_df = checkpoint(
            batch_df.dropDuplicates(["update_id"]).join(
                existing_df, "update_id", "left_anti"
            )
        )
        output_table.append(
            predict(unscored_df, model, spread_by=["update_id"]).selectExpr(
                "*", "head_count - expected AS residual"
            )
        )

    scorable_df = counted_sessions(updates_df).filter(
        "start_time_local IS NOT NULL AND head_count >= 0"
    )
    features_df = add_time_slots(add_calendar_keys(scorable_df)).select(
        "update_id", "session_id", "head_count", *BASE_MODEL.keys
    )
    return start(
        features_df.writeStream.foreachBatch(process_batch),
        checkpoint_path,
        trigger_interval,
    )
