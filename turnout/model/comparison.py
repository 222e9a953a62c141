"""Compare nested models to measure how much each term of the attendance model explains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.model.design import BASE_MODEL, ModelSpec
from turnout.model.fit import fit_totals
from turnout.model.totals import cluster_by_pool, aggregate_unweighted_totals
from turnout.scale.joins import salted_join
from turnout.scale.workspace import checkpoint

TIME = "concat_ws('|', hour_group, weekday_group)"
EMPTY_LEVEL = "''"

# Nested models, smallest first. Each entry holds SQL expressions for the cell key and the two shared factors.
NESTED_MODELS = {
    "constant": (EMPTY_LEVEL, EMPTY_LEVEL, EMPTY_LEVEL),
    "month": (EMPTY_LEVEL, "model_month", EMPTY_LEVEL),
    "month_room": ("room", "model_month", EMPTY_LEVEL),
    "month_room_time": ("room", "model_month", TIME),
    "month_cell": (f"concat_ws('|', room, {TIME})", "model_month", EMPTY_LEVEL),
}
PER_MODEL_SPEC = ModelSpec(cell=("unit",), shared=("season", "time_group"), by="model")


def compare_models(sessions: DataFrame) -> DataFrame:
    """Compute the deviance, Pearson chi-square and mean absolute error of each nested model.

    All models are fitted in the same passes. Their fitted means are pivoted to one row per cell and month,
    the finest grain of any model, so the sessions are joined only once.
    """
    grain_keys = BASE_MODEL.keys
    model_keys = PER_MODEL_SPEC.keys
    stack_args = ", ".join(
        f"{name!r}, {', '.join(terms)}" for name, terms in NESTED_MODELS.items()
    )
    stacked_df = checkpoint(
        aggregate_unweighted_totals(sessions, BASE_MODEL)
    ).selectExpr(
        "*", f"stack({len(NESTED_MODELS)}, {stack_args}) AS ({', '.join(model_keys)})"
    )
    totals_df = stacked_df.groupBy(*model_keys).agg(
        *(F.sum(name).alias(name) for name in ("sessions", "drawn", "observed"))
    )
    fit = fit_totals(
        checkpoint(cluster_by_pool(totals_df, PER_MODEL_SPEC)), PER_MODEL_SPEC, width=1
    )
    means_df = (
        salted_join(
            stacked_df, fit.expected(), model_keys, "inner", spread_by=grain_keys
        )
        .groupBy(*grain_keys)
        .agg(
            *(
                F.expr(f"max(IF(model = {name!r}, expected[0], NULL)) AS {name}")
                for name in NESTED_MODELS
            )
        )
    )
    unit_deviance = "IF(head_count > 0, head_count * ln(head_count / mean), 0) - (head_count - mean)"
    return (
        salted_join(sessions, means_df, grain_keys, "inner")
        .unpivot("head_count", list(NESTED_MODELS), "model", "mean")
        .groupBy("model")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(f"2 * sum({unit_deviance}) AS deviance"),
            F.expr(
                "sum(IF(mean > 0, pow(head_count - mean, 2) / mean, 0)) AS pearson_chi2"
            ),
            F.expr("avg(abs(head_count - mean)) AS mean_abs_error"),
        )
    )
