import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm.blocks import iter_blocks


@settings(deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1), st.integers(1, 10))
def test_blocks_are_bounded_and_independent_of_batch_size(lengths, batch_size):
    table = pa.table({"text": ["x" * length for length in lengths]})
    unbatched, batched = (
        [
            block["text"].to_pylist()
            for block in iter_blocks(iter(table.to_batches(size)), 500)
        ]
        for size in (None, batch_size)
    )
    assert unbatched == batched and sum(unbatched, []) == table["text"].to_pylist()
    assert all(sum(map(len, block[:-1])) < 500 for block in unbatched)
