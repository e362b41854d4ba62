"""Texts read as bytes in slices, whatever the layout of their column."""

from __future__ import annotations

import pyarrow as pa
import pytest

from baldosa.llm.text_bytes import text_slices

TEXTS = ["Ab", None, "", "XéY\nq", "a" * 20, "z"]


@pytest.mark.parametrize("size", [1, 7, 1000])
@pytest.mark.parametrize(
    "column",
    [
        pa.array(TEXTS),
        pa.array(["before", *TEXTS]).slice(1),
        pa.chunked_array([TEXTS[:2], TEXTS[2:4], TEXTS[4:]]),
        pa.array([None, None], pa.string()),
        pa.array([], pa.string()),
    ],
)
def test_slices_hold_every_text_whole(column, size):
    read = []
    for part in text_slices(column, size=size):
        assert part.start == len(read)
        ends = part.offsets[1:] - 1
        assert (part.data[ends] == 10).all()
        read += [bytes(part.data[a:b]).decode() for a, b in zip(part.offsets, ends)]
        assert part.stop == len(read)
    assert read == [text or "" for text in column.to_pylist()]
