"""Tests for text segmentation and the per-segment result cache."""

import pyarrow as pa
import pytest

from searoom.llm.segments import SegmentCache, Segments


def test_keeps_leading_spaces_and_splits_trailing_punctuation():
    segments = Segments.of(
        pa.array(["skipped", "to be,  or\u00a0 1.5 be.", "", "to"])[1:]
    )
    assert segments.distinct.to_pylist() == ["to", " be", ",", "  or\u00a0 1.5", "."]
    assert (segments.places.to_pylist(), segments.borders.tolist()) == (
        [0, 1, 2, 3, 1, 4, 0],
        [0, 6, 6, 7],
    )


@pytest.mark.parametrize(
    ("memory_bytes", "expected"),
    [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "a"])],
)
def test_recomputes_segment_only_after_cache_eviction(memory_bytes, expected):
    computed = []

    def compute_lengths(segments):
        computed.extend(segments.to_pylist())
        return pa.array(
            [[len(segment)] for segment in segments.to_pylist()],
            pa.large_list(pa.int32()),
        )

    cache = SegmentCache(compute_lengths, memory_bytes)
    for batch in (["a", "bb"], ["ccc", "bb"], ["bb", "a"]):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == [
            [len(segment)] for segment in batch
        ]
    assert computed == expected
