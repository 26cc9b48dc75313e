"""Tests for row-level expressions against plain Python, below and above the block size."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from reelmark.llm.expressions import extract_substrings, running_sums


def test_running_sums(frame):
    rng = random.Random(1)
    arrays = [
        rng.choices(range(-5, 50), k=size)
        for size in (0, 1, 255, 256, 257, 512, 70_000)
    ]
    df = frame([(numbers,) for numbers in arrays], "numbers array<int>")
    sums = [row[0] for row in df.select(running_sums(F.col("numbers"))).collect()]
    assert sums == [list(accumulate(numbers)) for numbers in arrays]


def test_extract_substrings_uses_code_point_offsets(frame):
    text = "".join(random.Random(2).choices("a é😀\r\n\x00 ", k=1024))
    offsets = [0, 1, 255, 256, 257, 700, 1023, 1024]
    spans = [
        {"start": start, "end": end}
        for start in offsets
        for end in offsets
        if start <= end
    ]
    rows = [(text, spans), ("", spans[:1]), (text, [])]
    df = frame(rows, "text string, wanted array<struct<start: int, end: int>>")
    actual = [
        row[0]
        for row in df.select(
            extract_substrings(F.col("text"), F.col("wanted"))
        ).collect()
    ]
    assert actual == [[text[span["start"] : span["end"]] for span in spans], [""], []]
