"""Click attribution, repeat click deduplication and click ring detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import money_total, total
from adtally.functions.time import HOUR, day_start, to_micros, time_bucket_index
from adtally.operators.components import find_connected_components
from adtally.operators.constraints import not_null
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_join
from adtally.operators.timelines import asof_join
from adtally.session import materialize

# A click can only be attributed to an impression with the same user, line item and unit.
EXPOSURE_KEY = ["user_id", "lineitem_id", "unit_id"]
EVENT_KEY = [*EXPOSURE_KEY, "created_at"]

ATTRIBUTION_WINDOW = timedelta(hours=1)
REPEAT_GAP = timedelta(seconds=10)
BURST_CLICKS = 4

_SLOTS_PER_BUCKET = 360


def attribute_clicks(
    clicks: DataFrame, impressions: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Add to each click the time of the last impression within `window` before it, and the delay.

    Few impressions are ever clicked, so a semi join first filters them to those close in time to
    a click. It compares only hashes, since a collision just adds an extra candidate. The as-of join
    avoids building click-impression pairs, and duplicate clicks share one lookup.
    """
    distinct_clicks = clicks.where(not_null(*EVENT_KEY)).select(EVENT_KEY).distinct()
    slot = time_bucket_index("created_at", window)
    slot_hash = F.xxhash64(*EXPOSURE_KEY, slot)
    prev_slot_hash = F.xxhash64(*EXPOSURE_KEY, slot - 1)
    click_slots = clicks.select(
        F.explode(F.array(slot_hash, prev_slot_hash)).alias("slot")
    ).distinct()
    hashed_impressions = impressions.where(not_null(*EVENT_KEY)).withColumn(
        "slot", slot_hash
    )
    candidates = (
        salted_join(hashed_impressions, click_slots, ["slot"], "left_semi")
        .select(EVENT_KEY)
        .distinct()
    )

    matches = (
        asof_join(distinct_clicks, candidates, EXPOSURE_KEY, "created_at", into="shown")
        .select(*EVENT_KEY, F.col("shown.created_at").alias("impression_at"))
        .where(F.col("created_at") - F.col("impression_at") <= F.lit(window))
    )
    delay = (to_micros("created_at") - to_micros("impression_at")).alias("delay_micros")
    attributed = salted_join(clicks, matches, EVENT_KEY, "left")
    return attributed.select(*clicks.columns, "impression_at", delay)


def compute_gross_and_net_clicks(
    clicks: DataFrame, gap: timedelta = REPEAT_GAP
) -> DataFrame:
    """Aggregate clicks and revenue per day and line item, with and without repeat clicks.

    A click is a repeat if the previous click with the same exposure key is at most `gap` earlier.
    Timestamp ties are ordered by highest revenue first. Clicks with a null id are never repeats.
    Within a time slot of length `gap`, all clicks but the first are repeats, so bursts are
    pre-aggregated by slot before sorting.
    """
    revenue = F.col("revenue")
    click_order = F.struct("created_at", revenue.isNull(), -revenue)
    slots = (
        clicks.where(not_null("created_at"))
        .withColumn("day_start", day_start("created_at"))
        .groupBy(
            *EXPOSURE_KEY,
            "day_start",
            time_bucket_index("created_at", gap).alias("slot"),
        )
        .agg(
            F.count("*").alias("clicks"),
            F.sum(revenue).alias("slot_revenue"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.min_by(revenue, click_order).alias("first_pay"),
        )
    )
    # Bucket the slots to keep window partitions small. Each bucket's last slot is copied into the
    # next bucket so that lag() works across the boundary.
    bucket, next_slot_bucket = (
        F.floor((F.col("slot") + offset) / _SLOTS_PER_BUCKET) for offset in (0, 1)
    )
    bucket_window = Window.partitionBy(*EXPOSURE_KEY, "stretch").orderBy("first_at")
    slots = (
        slots.withColumn("stretch", F.explode(F.sequence(bucket, next_slot_bucket)))
        .withColumn(
            "repeats", F.col("first_at") - F.lag("last_at").over(bucket_window) <= gap
        )
        .where(F.col("stretch") == bucket)
    )

    has_null_key = ~not_null(*EXPOSURE_KEY)
    is_repeat = F.col("repeats")
    net_clicks = F.when(has_null_key, F.col("clicks")).when(is_repeat, 0).otherwise(1)
    net_revenue = (
        F.when(has_null_key, F.col("slot_revenue"))
        .when(is_repeat, 0)
        .otherwise(F.col("first_pay"))
    )
    return slots.groupBy("day_start", "lineitem_id").agg(
        total("clicks").alias("gross_clicks"),
        total(net_clicks).alias("net_clicks"),
        money_total("slot_revenue").alias("gross_revenue"),
        money_total(net_revenue).alias("net_revenue"),
    )


def find_burst_edges(clicks: DataFrame, min_clicks: int = BURST_CLICKS) -> DataFrame:
    """Find user-unit pairs with at least `min_clicks` distinct click times in one clock hour."""
    dedup_key = ["user_id", "unit_id", "created_at"]
    return (
        clicks.where(not_null(*dedup_key))
        .select(dedup_key)
        .distinct()
        .groupBy("user_id", "unit_id", time_bucket_index("created_at", HOUR))
        .count()
        .where(F.col("count") >= min_clicks)
        .select("user_id", "unit_id")
        .distinct()
    )


def find_click_rings(edges: DataFrame) -> DataFrame:
    """Label each user-unit edge with the id and size of its ring (connected component).

    A ring is identified by its smallest unit id. Each user's units are connected to the smallest
    of them rather than pairwise, so the unit graph has no more edges than the input.
    """
    edges = materialize(edges, "links")
    anchors = edges.groupBy("user_id").agg(F.min("unit_id").alias("anchor"))
    anchored_edges = materialize(
        join_summary(edges, anchors, "user_id"), "anchored-links"
    )
    components = find_connected_components(anchored_edges, "unit_id", "anchor")
    members = anchored_edges.join(
        components, F.col("unit_id") == F.col("node"), "left"
    ).select(
        "user_id", "unit_id", "anchor", F.coalesce("root", "unit_id").alias("ring_id")
    )
    sizes = members.groupBy("ring_id").agg(
        F.count_if(F.col("unit_id") == F.col("anchor")).alias("ring_users"),
        F.count_distinct("unit_id").alias("ring_units"),
    )
    return join_summary(members, sizes, "ring_id").select(
        "user_id", "unit_id", *sizes.columns
    )
