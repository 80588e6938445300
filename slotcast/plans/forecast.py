"""How many devices each segment's slots can reach, for every date of a range.

A slot targets (segment, menu) pairs: devices that list the segment and have not opted out of the menu. What
a segment reaches on a date is the union of the targets of all its slots of that date.

Each target holds a bitmap over segments and dates: whether a slot of the segment has the target on the date.
The union of the bitmaps of a device's own few targets tells all segments and dates that reach it, and these
unions are added up bit by bit. The work grows with the devices, however many slots and targets a segment has,
and no row per device and slot or date is ever built. Segments are handed to the tasks in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.context import DateRange, RunContext
from slotcast.operators import targeting
from slotcast.operators.bitmaps import blocks, column_counts, known
from slotcast.operators.joins import small
from slotcast.operators.schedule import active_dates
from slotcast.plans.profiles import device_profiles
from slotcast.sources.catalog import Catalog
from slotcast.sources.scratch import written

#: Devices of one block, and words of 64 dates of all targets that tasks hold at once.
DEVICES, TARGETS = 1 << 16, 1 << 23
#: Bytes of unions that are added up at once.
UNITED = 1 << 21


def segment_targets(cat: Catalog, dates: DateRange) -> DataFrame:
    """(seg_id, menu_id, target, days): the dates on which slots of a segment have a target, as bits of 64-bit words."""
    slots = active_dates(cat["slot"].select("slot_id", "exposure_id", "start_dt", "end_dt", "nudge_id"), dates)
    menus = small(cat["exposure"].select("exposure_id", "menu_id"))
    day = F.datediff(F.to_date("save_date", "yyyyMMdd"), F.lit(dates.first))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % 64)
    words = [f"word_{i}" for i in range(-(-len(dates.dates()) // 64))]
    days = slots.join(menus, "exposure_id", "left").groupBy("slot_id", "menu_id").agg(
        *[F.bit_or(F.when(F.floor(day / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(w) for i, w in enumerate(words)])
    segs = small(targeting.active_segments(cat["seg"]).select("seg_id"))
    links = cat["slot_seg"].select("slot_id", "seg_id").join(segs, "seg_id", "left_semi").distinct()
    # A target of a slot counts for every segment that the slot has.
    reached = links.join(days, "slot_id").join(links.select("slot_id", F.col("seg_id").alias("target")), "slot_id")
    return reached.groupBy("seg_id", "menu_id", "target").agg(*[F.bit_or(w).alias(w) for w in words]).select(
        "seg_id", "menu_id", "target", F.array(*words).alias("days"))


def _count(shared):
    """Devices that each segment reaches on each date, and those of them that list the segment, added up per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, menus, segments, places, days = shared.value
        # The last menu stands for targets without one, which nobody can opt out of.
        table = np.zeros((len(menus) + 1, len(names), len(segments), days.shape[1]), np.uint64)
        table[places] = days
        table = table.reshape(*table.shape[:2], -1)
        width = days.shape[1]
        place = np.full(len(names), -1)
        place[segments] = np.arange(len(segments))
        reached, members = np.zeros((2, len(segments), width * 64), np.int64)

        @lru_cache(maxsize=8)
        def open_targets(opted_out: bytes) -> np.ndarray:
            return np.bitwise_or.reduce(table[~np.frombuffer(opted_out, bool)], axis=0)

        def add(unions: list[np.ndarray], own: list[np.ndarray]) -> None:
            """Adds unions of some devices, and the words of the segments that these devices list themselves."""
            if unions:
                reached[:] += column_counts(np.concatenate(unions)).reshape(reached.shape)
            if own:
                listed, words = (np.concatenate(x) for x in zip(*own))
                order = np.argsort(listed, kind="stable")
                found, starts = np.unique(listed[order], return_index=True)
                if len(found):
                    bits = np.unpackbits(words[order].view(np.uint8), axis=1, bitorder="little")
                    members[found] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)

        for block in blocks(batches, DEVICES):
            rows, found = known(block["seg_ids"], names)
            rows, found = np.divmod(np.unique(rows * np.int64(len(names)) + found), len(names))
            starts = np.searchsorted(rows, np.arange(block.num_rows + 1))
            lengths = np.diff(starts)
            out = np.zeros((block.num_rows, len(menus) + 1), bool)
            out[known(block["exclude_menu_ids"], menus)] = True
            choices, choice = np.unique(out, axis=0, return_inverse=True)
            groups, group = np.unique(choice.reshape(-1) * np.int64(len(names) + 1) + lengths, return_inverse=True)
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(len(groups) + 1))
            step, held, unions, own = max(1, UNITED // (8 * table.shape[2])), 0, [], []
            for number, low, high in zip(groups, bounds[:-1], bounds[1:]):
                which, length = divmod(int(number), len(names) + 1)
                if not length:
                    continue
                bitmaps = open_targets(choices[which].tobytes())
                for start in range(low, high, step):
                    first = starts[order[start:min(start + step, high)]]
                    union = bitmaps[found[first]]
                    for i in range(1, length):
                        union |= bitmaps[found[first + i]]
                    for i in range(length):
                        listed = place[found[first + i]]
                        mine = np.flatnonzero(listed >= 0)
                        own.append((listed[mine], union.reshape(len(first), -1, width)[mine, listed[mine]]))
                    unions.append(union)
                    held += len(union)
                    if held >= step:
                        add(unions, own)
                        held, unions, own = 0, [], []
            add(unions, own)
        segment, date = np.nonzero(reached)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.take(pa.array(segments[segment]))), pa.array(date), *(pa.array(x[segment, date]) for x in (reached, members))],
            ["segment", "day", "devices", "members"])
    return run


def segment_reach_forecast(cat: Catalog, dates: DateRange) -> DataFrame:
    """Per active segment and date, the devices eligible for at least one of the segment's slots, and those of
    them that list the segment. Segments and dates without slots stay, with zeros."""
    spark = cat.spark
    every = targeting.active_segments(cat["seg"]).select(
        "seg_id", F.explode(F.array(*map(F.lit, dates.d8_list())).cast("array<string>")).alias("save_date"))
    counts = spark.createDataFrame([], "segment string, day long, devices long, members long")
    if dates.dates():
        targets = written(segment_targets(cat, dates), "targets")
        # Segments and menus are lookups; every segment with slots is a target of its own.
        ids = sorted(r[0] for r in targets.select("seg_id").distinct().collect())
        menus = pa.array(sorted(r[0] for r in targets.select("menu_id").distinct().collect() if r[0] is not None), pa.string())
        names = pa.array([str(i) for i in ids], pa.string())
        profiles = device_profiles(cat["stb_info"], RunContext.of(None, 0)).filter(F.col("exclude_all_yn") != "Y")
        devices = written(profiles.select("seg_ids", "exclude_menu_ids"), "devices")
        words = -(-len(dates.dates()) // 64)
        step = max(1, TARGETS // max(1, len(ids) * (len(menus) + 1) * words))
        for first in range(0, len(ids), step):
            own = ids[first:first + step]
            part = targets.filter(F.col("seg_id").between(own[0], own[-1])).toArrow().combine_chunks()
            menu = part["menu_id"].combine_chunks()
            places = (np.where(menu.is_null(), len(menus), pc.index_in(menu, menus).fill_null(0)),
                      np.searchsorted(ids, part["target"]), np.searchsorted(own, part["seg_id"]))
            days = pc.list_flatten(part["days"]).to_numpy().view(np.uint64).reshape(-1, words)
            shared = spark.sparkContext.broadcast((names, menus, np.arange(first, first + len(own)), places, days))
            counts = counts.unionByName(devices.mapInArrow(_count(shared), counts.schema))
    total = counts.groupBy("segment", "day").agg(F.sum("devices").alias("devices"), F.sum("members").alias("members")).select(
        F.col("segment").cast("long").alias("seg_id"), "devices", "members",
        F.date_format(F.date_add(F.lit(dates.first), F.col("day").cast("int")), "yyyyMMdd").alias("save_date"))
    return every.join(total, ["seg_id", "save_date"], "left").select(
        "save_date", "seg_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("devices", "members")])


def run_segment_reach_forecast(spark: SparkSession, source: str, first=None, last=None, time_of_day=None) -> DataFrame:
    return segment_reach_forecast(Catalog(spark, source), DateRange.of(first, last, time_of_day))
