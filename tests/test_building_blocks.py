"""Test skew-resistant operators against brute-force reference implementations."""

import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from seasonbook.operators.lookups import broadcast_if_small
from seasonbook.operators.page_chains import page_chains
from seasonbook.operators.quantiles import exact_quantiles
from seasonbook.operators.ranges import range_totals, range_totals_as_known
from seasonbook.operators.running import with_row_number, with_running_aggregates
from tests.building import collect_as_dict, make_df, make_page, collect_sorted


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.shuffle.partitions": "17"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates_match_window_functions(spark, many_slices, combine):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2, None]), position, rng.choice([None, *range(-9, 9)]))
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key INT, at INT, value INT")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = Window.partitionBy("key")
    expected_df = df.select(
        "at",
        combine("value").over(preceding_window),
        combine("value").over(full_window),
    )
    result_df = with_running_aggregates(
        df, ["key"], ["at"], combine, {"before": "value"}, {"all": "value"}
    )
    assert collect_sorted(result_df, "at", "before", "all") == collect_sorted(
        expected_df
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_slices):
    ranked_df = with_row_number(spark.range(50), [], [desc("id")], "place")
    assert collect_as_dict(ranked_df, "id", "place") == {
        row_id: 50 - row_id for row_id in range(50)
    }


@pytest.mark.parametrize("as_known", [False, True])
def test_range_totals_match_nested_loop_join(spark, as_known):
    rng = random.Random(2)

    def random_epoch_ms() -> int:
        return rng.randrange(-64, 64) * 2**18 + rng.choice([-1, 0, 1])

    points = [
        (rng.randrange(2), random_epoch_ms(), rng.randrange(99), rng.randrange(9))
        for _ in range(600)
    ]
    ranges = [
        (
            n,
            rng.randrange(3),
            *sorted([random_epoch_ms(), random_epoch_ms()]),
            rng.randrange(9),
        )
        for n in range(300)
    ]
    expected = {}
    for range_id, key, first_ms, last_ms, cutoff in ranges:
        matched_values = [
            value
            for point_key, epoch_ms, value, known_at in points
            if point_key == key
            and first_ms <= epoch_ms <= last_ms
            and (known_at <= cutoff or not as_known)
        ]
        expected[range_id] = (len(matched_values), sum(matched_values))

    totals_df = (range_totals_as_known if as_known else range_totals)(
        spark.createDataFrame(
            ranges, "id INT, key INT, first_ms LONG, last_ms LONG, known_at LONG"
        ),
        spark.createDataFrame(
            points, "key INT, epoch_ms LONG, value LONG, known_at LONG"
        ),
        ["key"],
    )
    assert collect_as_dict(totals_df, "id", "points", "value_sum") == expected


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "single": [4.0],
        "far apart": [-1e9, 1e9],
        "ties": [0.0] * 90 + [7.0] * 10,
        "one bin": (1000 + rng.random(101) / 10).tolist(),
        "wide": rng.standard_cauchy(2000).tolist(),
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    quantiles = {"lowest": 0.0, "q1": 0.25, "q2": 0.5, "p90": 0.9, "highest": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "name STRING, v DOUBLE"), ["name"], "v", quantiles
    )
    assert collect_as_dict(result_df, "name", *quantiles) == {
        name: pytest.approx(
            tuple(np.quantile(group, list(quantiles.values()))), rel=1e-12
        )
        for name, group in groups.items()
    }


def test_quantiles_apply_frequency_weights(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 3), (0, 9.0, 1)], "key INT, v DOUBLE, copies LONG"
    )
    result_df = exact_quantiles(
        df, ["key"], "v", {"q2": 0.5, "q3": 0.75}, col("copies")
    )
    assert collect_sorted(result_df) == [(0, 1.0, 3.0)]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(
    spark, configure, capsys, max_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 10


def reference_page_chains(pages: list[dict]) -> dict[int, tuple]:
    """Resolve pagination chains by breadth-first search from the first pages, lowest ID first."""
    queue = deque(
        sorted(
            (p for p in pages if p["page_token"] is None), key=lambda p: p["page_id"]
        )
    )
    positions = {
        first_page["page_id"]: (first_page["page_id"], 1) for first_page in queue
    }
    complete_chains = set()
    while queue:
        current = queue.popleft()
        first_page_id, page_no = positions[current["page_id"]]
        if not current["next_page_token"]:
            complete_chains.add(first_page_id)
            continue
        next_key = (current["athlete_id"], current["next_page_token"])
        for candidate in pages:
            if (
                candidate["athlete_id"],
                candidate["page_token"],
            ) == next_key and candidate["page_id"] not in positions:
                positions[candidate["page_id"]] = (first_page_id, page_no + 1)
                queue.append(candidate)
    reachable = {
        page_id: (*position, position[0] in complete_chains)
        for page_id, position in positions.items()
    }
    return {
        p["page_id"]: reachable.get(p["page_id"], (None, None, False)) for p in pages
    }


def test_page_chains_match_breadth_first_search(spark):
    rng = random.Random(4)
    long_chain = [(None, 0), *((n, n + 1) for n in range(1500)), (1500, None)]
    reachable_cycle = [(None, 3), *((n, (n + 1) % 7) for n in range(7))]
    unreachable_cycle = [(n, (n + 1) % 5) for n in range(5)]
    diamonds = [(None, 0), *((n, f"{n}{branch}") for n in range(9) for branch in "ab")]
    diamonds += [(f"{n}{branch}", n + 1) for n in range(9) for branch in "ab"]
    random_graphs = [
        [tuple(rng.choices([None, *range(14)], k=2)) for _ in range(24)]
        for _ in range(40)
    ]
    pages = [
        make_page(
            athlete_id=athlete_id,
            page_token=None if token is None else str(token),
            next_page_token=None if next_token is None else str(next_token),
        )
        for athlete_id, edges in enumerate(
            [long_chain, reachable_cycle, unreachable_cycle, diamonds, *random_graphs]
        )
        for token, next_token in rng.sample(edges, len(edges))
    ]
    chains_df = page_chains(make_df(spark, "calendar_pages", pages + pages[::9]))
    assert collect_as_dict(
        chains_df, "page_id", "first_page_id", "page_no", "is_complete"
    ) == reference_page_chains(pages)
