import numpy as np
import pytest

from tests.building import collect_by_key, make_dataframe, ids, session, table
from turnout.operators import outliers
from turnout.operators.features import add_time_slots
from turnout.settings import VoteRule


def get_tail_names(spark, counts):
    names_df = table(
        spark,
        "class_name string",
        *((name,) for name, count in counts.items() for _ in range(count)),
    )
    flagged_df = outliers.cumulative_share_tail(
        outliers.class_frequency_share(names_df), 0.95
    )
    return sorted(row.name_lower for row in flagged_df.filter("in_tail").collect())


def test_tail_excludes_name_exactly_at_cutoff(spark):
    assert get_tail_names(spark, {"A": 80, "a": 10, "b": 5, "c": 3, "d": 2}) == [
        "c",
        "d",
    ]


def test_tail_breaks_ties_by_name_and_counts_null_names_in_total(spark):
    assert get_tail_names(spark, {"a": 93, "z": 2, "é": 2, "b": 2, None: 1}) == [
        "z",
        "é",
    ]


def test_bands_interpolate_and_skip_null_peers(spark):
    df = table(
        spark,
        "instructor string, head_count double",
        *[("", n) for n in (1, 2, 4, 10)],
        ("Bo", 7),
        (None, 3),
    )
    bands = outliers.peer_quantile_band(df, VoteRule(dimensions=("instructor",)))
    assert collect_by_key(
        bands, "sessions", "band_low", "band_high", key="peer_value"
    ) == {
        "": (4, pytest.approx(1.3), pytest.approx(8.2)),
        "Bo": (1, 7, 7),
    }


def test_approx_bands_are_within_one_percent_rank_error(spark):
    values = np.random.default_rng(0).permutation(20_000).astype(float)
    df = table(
        spark,
        "slot string, head_count double",
        *(("busy", value) for value in values),
        ("once", 3),
    )
    bands = outliers.peer_quantile_band_approx(df, VoteRule(dimensions=("slot",)))
    actual = collect_by_key(
        bands, "sessions", "band_low", "band_median", "band_high", key="peer_value"
    )
    assert actual == {
        "busy": pytest.approx((20_000, 2_000, 10_000, 18_000), abs=200),
        "once": (1, 3, 3, 3),
    }


@pytest.fixture(scope="module")
def sessions(spark):
    common_sessions = [
        session(f"usual{number}", head_count=float(5 + number % 11))
        for number in range(200)
    ]
    rare_sessions = [
        session("ordinary", class_name="Ordinary"),
        session("two", class_name="Two", classroom="Own", class_type="Own"),
        session(
            "three",
            class_name="Three",
            classroom="Attic",
            class_type="Odd",
            instructor="Guest",
        ),
        session("four", class_name="Gala", head_count=200.0),
        session("variant", class_name="GALA"),
        session("on_bound", class_name="Bound", head_count=14.0),
    ]
    return add_time_slots(make_dataframe(spark, common_sessions + rare_sessions))


def test_three_outlier_votes_remove_class_by_exact_name(sessions):
    votes = outliers.vote_removal(sessions, VoteRule())
    # Yoga crosses the cumulative share cutoff, so it is also included in the vote.
    expected = {
        "Yoga": 0,
        "Ordinary": 0,
        "Two": 2,
        "Three": 3,
        "Gala": 4,
        "GALA": 0,
        "Bound": 4,
    }
    assert collect_by_key(votes, "votes", key="class_name") == expected
    filtered_df = outliers.drop_removed_classes(sessions, votes.filter("removed"))
    assert set(ids(sessions)) - set(ids(filtered_df)) == {"three", "four", "on_bound"}


def test_cutoff_sweep_matches_vote_removal_for_each_setting(sessions):
    for row in outliers.tail_cutoff_sweep(
        sessions, VoteRule(), (90, 99), (2, 4)
    ).collect():
        votes = outliers.vote_removal(
            sessions, VoteRule(row.cutoff_percent / 100, min_votes=row.min_votes)
        ).collect()
        removed_session_counts = [vote.sessions for vote in votes if vote.removed]
        assert row[2:] == (
            len(votes),
            len(removed_session_counts),
            sum(removed_session_counts),
        )
