"""Mix sources to target weights using exact word budgets.

Each source fills its word budget with as many full epochs as fit, and the remainder is sampled from its documents:
they are keyed by a hash, range-sorted, and cut off where the running word count reaches the budget. Running totals
are computed across tasks, so a source of any size is distributed evenly, and neither the sources nor the documents
are ever collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.errors import SettingsError
from turnout.scale.joins import lookup_join
from turnout.scale.ranking import add_row_numbers, running_total
from turnout.scale.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``weights`` is either a mapping from source name to weight, with unlisted sources defaulting to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The mix holds ``volume`` times the corpus word
    count. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise SettingsError(
                "a mix needs weights and a volume that are not negative, and at least one epoch"
            )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and words ``taken``.

    For each source, ``taken`` sums to the rounded target, with at most one document partially sampled. A null source
    is treated as its own source, and null or empty texts have size 0 and contribute nothing. Duplicate rows count as
    separate documents. The plan depends on the seed and the rows, but not on row order or partitioning. Long texts are
    counted in full, other columns are ignored regardless of name, and empty input gives an empty plan.
    """
    return _build_plan(docs, settings).select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the sampled rows with all their columns, each repeated as many times as it is sampled.

    Texts are never truncated. The document at a source's cutoff is included in full, along with its duplicates, if the
    plan takes at least half of it. Each cutoff reduces to one hash threshold per source, so no text is shuffled.
    Columns may have any names, and empty input gives empty output.
    """
    cutoffs = checkpoint(
        _build_plan(docs, settings)
        .groupBy("origin", "epochs")
        .agg(
            F.expr(
                "max(IF(size > 0 AND 2 * (taken - epochs * size) >= size, draw, NULL)) AS last_draw"
            )
        )
    )
    keyed_docs = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        *_keys(settings), F.struct("*").alias("row")
    )
    return (
        lookup_join(keyed_docs, cutoffs, ["origin"], "inner", ["draw"])
        .selectExpr(
            "row", "explode(array_repeat(0, int(epochs) + IF(draw <= last_draw, 1, 0)))"
        )
        .select("row.*")
    )


def _keys(settings: MixSettings) -> list[Column]:
    """Return ``origin``, a null-safe join key for the source, and ``draw``, a seeded hash used as a random sort key."""
    return [
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"),
    ]


def _build_plan(docs: DataFrame, settings: MixSettings) -> DataFrame:
    # This id only breaks ties between otherwise identical rows.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    doc_sizes = checkpoint(
        docs.select(
            "doc_id", *_keys(settings), word_count("text").alias("size"), tiebreaker
        )
    )
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    targets = _allocate_targets(
        checkpoint(_assign_weights(sources, settings.weights)), settings
    )
    running_totals = running_total(
        doc_sizes, "size", ["draw", "doc_id", "size", "serial"], ["origin"]
    )
    return (
        lookup_join(
            running_totals,
            targets.drop("count"),
            ["origin"],
            "inner",
            ["serial"],
            key_counts=targets,
        )
        .selectExpr("*", "bigint(round(target)) AS budget")
        .selectExpr(
            "*",
            "budget DIV greatest(source_size, 1) AS epochs",
            "running_total - size AS before",
        )
        .selectExpr(
            "*",
            "epochs * size + least(size, greatest(0, budget - epochs * source_size - before)) AS taken",
        )
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "origin struct<source: string>, weight double"
        )
        return sources.join(weights_df, "origin", "left").fillna(0.0, "weight")
    numbered_sources = add_row_numbers(
        sources, "number", [F.asc_nulls_last("origin.source")]
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered_sources.withColumn(
        "weight", weight_array[(F.col("number") - 1) % len(weights)]
    ).drop("number")


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's ``target`` by repeatedly capping sources over their limit and redistributing the excess."""
    weight = F.col("weight")
    limit = (F.col("source_size") * settings.max_epochs).cast("double")
    is_capped, prev_num_capped = F.lit(False), -1
    while True:
        total, allocated, uncapped_weight, num_capped = sources.select(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(is_capped, limit)), F.lit(0.0)),
            F.coalesce(
                F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
                    "double"
                ),
                F.lit(0.0),
            ),
            F.count_if(is_capped),
        ).first()
        share = (
            (settings.volume * total - allocated) * weight / uncapped_weight
            if uncapped_weight
            else F.lit(0.0)
        )
        if num_capped == prev_num_capped:
            target = F.when(is_capped, limit).otherwise(share)
            return sources.select(
                "origin", "count", "source_size", target.alias("target")
            )
        is_capped = is_capped | (share > limit)
        prev_num_capped = num_capped
