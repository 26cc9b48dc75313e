"""Row-level helpers built from native Spark expressions that scale to long arrays and strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside lambdas, Spark would otherwise re-evaluate the expression on every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array.

    Appending to an array copies it, so sums are computed within blocks and offset by the
    cumulative block totals.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + x)

        return F.aggregate(values, F.array(initial), append_sum)

    def accumulate_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(F.lit(0), totals), 1, F.size(blocks))
        sums = F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(prefix_sums(offset, block), 2, _BLOCK_SIZE),
        )
        return F.flatten(sums)

    return let(let(numbers, _split_into_blocks), accumulate_blocks)


def extract_substrings(text: Column, intervals: Column) -> Column:
    """Extract the substring for each ``[start, end)`` interval, measured in code points.

    Spark scans from the start of a string for each substring, so the text is split into blocks
    first.
    """

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (pos / _BLOCK_SIZE).cast("int") for pos in (start, end)
        )
        block_text = F.array_join(_slice_array(blocks, first_block, last_block), "")
        return block_text.substr(start % _BLOCK_SIZE + 1, end - start)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0),
        lambda blocks: F.transform(
            intervals,
            lambda span: extract_substring(blocks, span["start"], span["end"]),
        ),
    )


def _split_into_blocks(values: Column) -> Column:
    last = F.greatest(F.size(values) - 1, F.lit(0))

    def get_block(first: Column) -> Column:
        return F.array_compact(
            _slice_array(values, first, F.least(first + _BLOCK_SIZE - 1, last))
        )

    return F.transform(F.sequence(F.lit(0), last, F.lit(_BLOCK_SIZE)), get_block)


def _slice_array(values: Column, first: Column, last: Column) -> Column:
    """Slice ``[first, last]`` without copying the whole array. Out-of-bounds indices yield null."""
    return F.transform(F.sequence(first, last), lambda i: F.get(values, i))
