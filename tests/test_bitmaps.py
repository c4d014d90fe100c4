"""Test daily bitmaps against a reference implementation using Python sets."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyhouse.operators import bitmaps
from tallyhouse.plans.revenue.distinct_counts import (
    COUNTED_KEYS,
    distinct_counts,
    merge_batch,
)
from tests.awkward_tables import write_tables
from tests.brute_force_time import get_period_start
from tests.comparing import collect_sorted_rows
from tests.frames import make_df

KEYS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]


def generate_order_lines(seed):
    rng = random.Random(seed)
    return [
        {
            "channel": rng.choice(["shop", "web"]),
            "order_date": date(2023, 11, 1) + timedelta(days=rng.randrange(0, 160, 8)),
            "loaded_at": datetime(2024, 5, rng.randint(1, 28)),
            "customer_key": rng.choice(KEYS[:2]),
            "item_key": rng.choice(KEYS[1:]),
            "order_id": rng.randrange(-100, 100),
        }
        for _ in range(60)
    ]


def reference_counts(order_lines):
    groups = defaultdict(list)
    for line in order_lines:
        for level in bitmaps.LEVELS:
            period_start = (
                None
                if level == bitmaps.TOTAL
                else get_period_start(line["order_date"], level)
            )
            for channel in (line["channel"], None):
                groups[channel, level, period_start].append(line)
    return {
        (
            *group_key,
            *(
                len({row[k] for row in rows} - {None}) or None
                for k in COUNTED_KEYS.values()
            ),
        )
        for group_key, rows in groups.items()
    }


def test_integer_keys_round_trip_through_bitmaps(spark):
    rows = [(date(2024, 1, 1), key) for key in KEYS]
    bitmaps_df = bitmaps.build_daily_bitmaps(
        make_df(spark, "day date, k bigint", rows * 2), "day", {"k": "k"}
    )
    assert collect_sorted_rows(bitmaps.members(bitmaps_df), "day", "key") == rows


def test_rejects_string_keys(spark):
    with pytest.raises(TypeError, match="integer keys"):
        bitmaps.build_daily_bitmaps(
            make_df(spark, "day date, k string", []), "day", {"names": "k"}
        )


def test_merge_is_incremental_and_idempotent_for_overlapping_batches(spark, tmp_path):
    old_lines = generate_order_lines(1)
    new_lines = generate_order_lines(2)
    target = str(tmp_path / "summary")
    merge_batch(
        spark,
        write_tables(tmp_path / "old", {"order_facts": old_lines}),
        target,
        None,
        None,
    )
    new_source = write_tables(tmp_path / "new", {"order_facts": new_lines})
    assert merge_batch(spark, new_source, target, datetime(2024, 5, 10), None)
    assert merge_batch(spark, new_source, target, None, datetime(2024, 5, 20))

    files_before = set(Path(target).rglob("*"))
    assert merge_batch(spark, new_source, target, None, None) == 0
    assert set(Path(target).rglob("*")) == files_before
    counts_df = distinct_counts(spark, target)
    assert set(collect_sorted_rows(counts_df)) == reference_counts(
        old_lines + new_lines
    )
    assert all(target in path for path in counts_df.inputFiles())
