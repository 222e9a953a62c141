"""Persist a fitted model as a table and predict attendance for unseen sessions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.model.design import CELL
from turnout.model.fit import PoissonFit, fit_poisson
from turnout.scale.joins import lookup_join
from turnout.scale.workspace import checkpoint
from turnout.schemas import DOUBLE, STRING, build_schema
from turnout.sources.snapshots import SnapshotTable

SAVED_MODEL = build_schema(
    term_kind=STRING,
    room=STRING,
    hour_group=STRING,
    weekday_group=STRING,
    model_month=STRING,
    value=DOUBLE,
)


def _month_effect(effects: dict[str, float]) -> Column:
    """Look up the effect of a session's month. Unseen months fall back to the latest fitted month."""
    if not effects:
        return F.lit(None).cast("double")
    effect_map = F.create_map(
        *(F.lit(item) for pair in effects.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(effect_map, F.col("model_month")), F.lit(effects[max(effects)])
    )


def model_table(fit: PoissonFit) -> DataFrame:
    """Convert an unweighted base model fit to a table of cell rates, pooled room rates and month effects."""
    months = fit.design.levels["model_month"]
    effects = dict(zip(months, np.exp(fit.log_effects[0, :, 0]).tolist(), strict=True))
    return (
        fit.totals.withColumn("effect", _month_effect(effects))
        .groupingSets([list(CELL), ["room"], ["model_month"]], *CELL, "model_month")
        .agg(
            F.expr(
                "coalesce(try_divide(sum(observed), sum(sessions * effect)), 0) AS rate"
            ),
            F.expr("max(effect) AS effect"),
        )
        .selectExpr(
            "CASE WHEN room IS NULL THEN 'month' WHEN hour_group IS NULL THEN 'room' ELSE 'cell' END AS term_kind",
            *CELL,
            "model_month",
            "IF(room IS NULL, effect, rate) AS value",
        )
    )


def save_model(fit: PoissonFit, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    SnapshotTable(fit.totals.sparkSession, path, SAVED_MODEL).replace(model_table(fit))


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest model saved at ``path``."""
    table = SnapshotTable(spark, path, SAVED_MODEL)
    table.require()
    return table.read()


def predict(
    sessions: DataFrame, model: DataFrame, spread_by: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Add ``expected`` and its ``basis``, using the cell rate and falling back to the room rate, then to null."""
    effects = dict(
        model.filter("term_kind = 'month'").select("model_month", "value").collect()
    )
    cell_rates = model.filter("term_kind = 'cell'").selectExpr(
        *CELL, "value AS cell_rate"
    )
    room_rates = model.filter("term_kind = 'room'").selectExpr(
        "room", "value AS room_rate"
    )
    joined = lookup_join(sessions, cell_rates, CELL, "left", spread_by)
    joined = lookup_join(
        joined,
        room_rates,
        ["room"],
        "left",
        spread_by,
        key_counts=sessions.groupBy("room").count(),
    )
    basis = "CASE WHEN cell_rate IS NOT NULL THEN 'cell' WHEN room_rate IS NOT NULL THEN 'room' ELSE 'none' END"
    expected = F.expr("coalesce(cell_rate, room_rate)") * _month_effect(effects)
    return joined.withColumns({"basis": F.expr(basis), "expected": expected}).drop(
        "cell_rate", "room_rate"
    )


def holdout_week_accuracy(sessions: DataFrame, week_key: str) -> DataFrame:
    """Fit with one week held out and compute per-branch errors on that week, using the branch mean as a baseline."""
    is_holdout = F.col("week_key") == week_key
    training = sessions.filter(~is_holdout)
    predictions = predict(
        sessions.filter(is_holdout), checkpoint(model_table(fit_poisson(training)))
    )
    branch_means = checkpoint(
        training.groupBy("branch_id").agg(F.expr("avg(head_count) AS average"))
    )
    return (
        lookup_join(predictions, branch_means, ["branch_id"], "left")
        .selectExpr("*", "head_count - expected AS error")
        .groupBy("branch_id")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count(error) AS scored"),
            F.expr("avg(error) AS mean_error"),
            F.expr("avg(abs(error)) AS mean_abs_error"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr(
                "avg(abs(head_count - average)) FILTER (WHERE error IS NOT NULL) AS baseline_abs_error"
            ),
        )
    )
