"""Test timeline, ranking and graph operators against brute-force results."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from reelmark.operators.graph import connected_components, build_edges_by_key
from reelmark.operators.ranking import with_position
from reelmark.operators.timeline import join_as_of, with_next_start, with_session_number
from reelmark.runtime.scratch import Scratch
from reelmark.runtime.session import session_settings
from tests.support import sort_rows, rows_of

VERSIONS = "k int, valid_from timestamp_ntz"
EVENTS = "k int, t timestamp_ntz"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def random_times(seed, keys, count):
    """Return sorted, distinct (key, timestamp) pairs around 1970, microseconds to years apart."""
    rng = random.Random(seed)
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=30),
        timedelta(hours=7),
        timedelta(400),
    ]

    def sample_timestamp():
        return datetime(1970, 1, 1) + sum(
            (s * rng.randint(-2, 2) for s in steps), timedelta()
        )

    return sorted({(rng.choice(keys), sample_timestamp()) for _ in range(count)})


def test_next_start_within_and_across_partitions(frame):
    versions = random_times(1, [1, 1, 1, 2], 200)
    next_starts = [
        start if k == key else None for (key, _), (k, start) in pairwise(versions)
    ]
    expected = [
        (*version, start) for version, start in zip(versions, [*next_starts, None])
    ]
    assert rows_of(with_next_start(frame(versions, VERSIONS), "k")) == expected


@pytest.mark.parametrize("versions_per_slice", [1, 16, 1000])
def test_as_of_join_returns_exactly_one_version_per_event(frame, versions_per_slice):
    versions = [*random_times(2, [1] * 20 + [2], 150), (3, datetime(1970, 1, 1))]
    events = [*random_times(3, [1, 2, 3, 4], 600), (1, datetime.min), (1, datetime.max)]

    def get_version_start(key, event_time):
        starts = [start for k, start in versions if k == key]
        return max(
            (s for s in starts if s <= event_time), default=min(starts, default=None)
        )

    input_dfs = frame(events, EVENTS), frame(versions, VERSIONS)
    joined_df = join_as_of(*input_dfs, "k", "t", versions_per_slice)
    assert rows_of(joined_df) == sort_rows(
        (*event, get_version_start(*event)) for event in events
    )


def test_new_session_starts_when_inactivity_gap_is_exceeded(frame):
    events = sorted(random_times(4, [1, 2], 500) * 2)
    expected = [(*events[0], 1)]
    for (prev_key, prev_time), (key, event_time) in pairwise(events):
        session_number = expected[-1][2] + (
            event_time - prev_time > timedelta(minutes=30)
        )
        expected.append((key, event_time, session_number if key == prev_key else 1))
    assert (
        rows_of(with_session_number(frame(events, EVENTS), "k", "t", 1800)) == expected
    )


def test_positions_are_contiguous_across_range_partitions(spark, frame):
    df = frame(
        [(g, n) for g, size in enumerate((500, 3)) for n in range(size)], "g int, n int"
    )
    with Scratch(spark) as scratch:
        positions = rows_of(with_position(df, ["g"], [F.desc("n")], scratch))
    assert positions == [(g, n, (499, 2)[g] - n) for g, n in rows_of(df)]


def test_nodes_sharing_a_key_link_only_to_minimum_node(frame):
    df = frame(
        [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None), (6, None)],
        "n int, s string",
    )
    assert rows_of(build_edges_by_key(df, "n", ["s"])) == [(2, 1), (3, 1)]


def test_connected_components_resolves_long_chains_in_any_node_order(spark, frame):
    shuffled_nodes = random.Random(5).sample(range(1000, 1200), 200)
    chains = [list(range(-100, 100)), shuffled_nodes, [5000, 5002, 5001, 5000]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    with Scratch(spark) as scratch:
        roots = rows_of(
            connected_components(frame(edges, "high int, low int"), scratch)
        )
    assert roots == sorted(
        {(n, min(chain)) for chain in chains for n in chain if n > min(chain)}
    )
