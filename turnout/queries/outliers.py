"""Rare-class detection and vote-based outlier removal, over the full history or a single run."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import outliers
from turnout.operators.cleaning import counted_sessions
from turnout.operators.features import add_time_slots
from turnout.operators.outliers import PEER_GROUP
from turnout.queries.folder import DEFAULT_RUN_SETTINGS, DataFolder, read
from turnout.settings import RunSettings, VoteRule


def _load_session_history(spark: SparkSession, folder: str) -> DataFrame:
    return add_time_slots(counted_sessions(read(spark, folder, "class_sessions")))


def class_frequency_tail(
    spark: SparkSession, folder: str, rule: VoteRule = DEFAULT_RUN_SETTINGS.vote
) -> DataFrame:
    """Compute session frequency per class name and flag the rare classes in the tail of the distribution."""
    return outliers.cumulative_share_tail(
        outliers.class_frequency_share(_load_session_history(spark, folder)),
        rule.cutoff,
    )


def peer_quantile_band(
    spark: SparkSession, folder: str, rule: VoteRule = DEFAULT_RUN_SETTINGS.vote
) -> DataFrame:
    """Compute the attendance quantile band for each peer group (classroom, class type, instructor and slot)."""
    return outliers.peer_quantile_band(_load_session_history(spark, folder), rule)


def peer_quantile_band_approx(
    spark: SparkSession, folder: str, rule: VoteRule = DEFAULT_RUN_SETTINGS.vote
) -> DataFrame:
    """Approximate each peer group's quantile band and median in a single pass."""
    return outliers.peer_quantile_band_approx(
        _load_session_history(spark, folder), rule
    )


def nominate_tail_classes(
    spark: SparkSession, folder: str, rule: VoteRule = DEFAULT_RUN_SETTINGS.vote
) -> DataFrame:
    """Flag outlier candidates by comparing each rare class's median attendance with its peer groups' quantile bands."""
    return outliers.nominate_tail_classes(
        _load_session_history(spark, folder), rule
    ).select(
        *PEER_GROUP,
        "class_name",
        "sessions",
        "median_head_count",
        "band_low",
        "band_high",
        "nominated"
    )


def vote_removal(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the outlier vote count and removal flag for each rare class in a run."""
    votes_df = outliers.vote_removal(
        DataFolder(spark, folder).prepared(settings), settings.vote
    )
    return votes_df.select("class_name", "sessions", "votes", "removed")


def tail_cutoff_sweep(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count the classes and sessions a run would remove at different tail cutoffs and vote thresholds."""
    return outliers.tail_cutoff_sweep(
        DataFolder(spark, folder).prepared(settings), settings.vote
    )
