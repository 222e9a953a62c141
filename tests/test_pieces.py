"""Test that tasks process vectors in chunks of bounded size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.building import collect_by_key, chain, modelled
from turnout.model.fit import attach_expected, sum_over_cells
from turnout.operators import large_groups
from turnout.plans.modelling import fit_model
from turnout.scale import batches
from turnout.settings import Resampling


def test_chunks_respect_size_limit_and_preserve_all_rows():
    batch = pa.record_batch(
        {"vector": batches.to_packed(np.arange(1e6).reshape(-1, 100))}
    )
    chunks = list(batches.chunk_batches([batch.slice(0, 0), batch]))
    assert all(0 < chunk.nbytes <= batches.PIECE_BYTES for chunk in chunks)
    assert pa.concat_batches(chunks).equals(batch)


def test_small_chunk_size_does_not_change_predictions(spark, monkeypatch):
    sessions = modelled(spark, chain())
    expected = collect_by_key(
        attach_expected(sessions, fit_model(sessions, Resampling(5))), "expected"
    )
    monkeypatch.setattr(batches, "PIECE_BYTES", 500)
    fit = fit_model(sessions, Resampling(5))
    assert (
        sum_over_cells(
            fit.totals,
            fit.design,
            lambda totals: np.array([len(totals.cell) > 8]),
            (1,),
        )
        == 0
    )
    actual = collect_by_key(attach_expected(sessions, fit), "expected")
    assert actual == {
        session_id: pytest.approx(means, rel=1e-10)
        for session_id, means in expected.items()
    }


def test_large_groups_are_summarised_without_copying_a_whole_batch():
    groups = np.minimum(np.arange(40_000) % 10, 2)
    predictions = np.random.default_rng(0).random((40_000, 100))
    batch = pa.record_batch(
        {
            "group_no": groups,
            "head_count": groups * 1.0,
            "expected": batches.to_packed(predictions),
        }
    )
    session_counts = np.zeros(3)
    residual_sums = np.zeros((3, 100))
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    for summary in large_groups._summarise_parts([batch.slice(0, 0), batch]):
        (partial_agg,) = summary.to_pylist()
        session_counts[partial_agg["group_no"]] += partial_agg["sessions"]
        residual_sums[partial_agg["group_no"]] += partial_agg["residual_sum"]
        peak_arrow_bytes = max(
            peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
        )
    _, peak_traced_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_arrow_bytes + peak_traced_bytes < batch.nbytes / 2
    assert session_counts.tolist() == [4_000, 4_000, 32_000]
    assert residual_sums == pytest.approx(
        np.array(
            [(group - predictions[groups == group]).sum(axis=0) for group in range(3)]
        )
    )
