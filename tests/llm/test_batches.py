"""Test that Arrow columns convert back to their original Python values."""

import pyarrow as pa
import pytest

from playledger.llm.batches import python_values


@pytest.mark.parametrize(
    "values",
    [
        [None, 2**63 - 1, -(2**63), 0],
        [None, b"", b"\xff\x00", b"a\x00"],
        [None, [1, None], [], [2**62 + 1, 3], [4]],
        [[{"a": 1.5}], [], [None, {"a": None}]],
    ],
)
def test_preserves_values_and_types_for_every_slice(values):
    column = pa.array(values)
    for start in range(len(values)):
        for end in range(start, len(values) + 1):
            assert repr(python_values(column[start:end])) == repr(values[start:end])
