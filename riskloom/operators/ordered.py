"""Ordered scans within a key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task; when one patient (or the whole table, for a global order)
holds a third of the rows that task is the job.  :func:`ordered_scan`
instead range-partitions on ``(keys, order)`` so that a hot key is cut into
several ordered *segments*, runs the window per segment, and stitches the
segments together through a small per-segment summary (row counts, running
sums, first and last rows), joined back by segment.

The range-partitioned rows are checkpointed to the shared folder first:
segment ids then stay fixed even if executors are lost and stages rerun,
and the lineage is cut before the two branches that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

SEG = "_seg"
KEY = "_key"
LPOS = "_lpos"


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column], *,
                 position: str | None = "_pos",
                 lag_cols: list[str] = (), lead_cols: list[str] = (),
                 wrap_lead: bool = False,
                 running_sums: dict[str, Column] | None = None,
                 running_max: dict[str, Column] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` with order-dependent columns computed within ``keys``.

    * ``position`` -- 1-based position in ``order`` within the key.
    * ``lag_cols`` -- struct column ``_prev`` holding those columns of the
      previous row (null for the first row of a key).
    * ``lead_cols`` -- struct column ``_next`` of the next row; with
      ``wrap_lead`` the last row of a key takes the key's first row.
    * ``running_sums`` -- name -> value; inclusive running sums in order.
    * ``running_max`` -- name -> orderable value (a struct works); inclusive
      running maximum in order, nulls ignored (an as-of lookup).

    ``order`` must be a total order within a key (add a unique tie-breaker).
    Null keys form their own group.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints need the shared folder configured
    running_sums = dict(running_sums or {})
    running_max = dict(running_max or {})
    order_exprs = list(order)
    sum_tmp = {name: f"_v_{name}" for name in running_sums}
    prepared = df
    for name, expr in running_sums.items():
        prepared = prepared.withColumn(sum_tmp[name], expr)
    max_tmp = {name: f"_mv_{name}" for name in running_max}
    for name, expr in running_max.items():
        prepared = prepared.withColumn(max_tmp[name], expr)
    # One struct column stands for the key: struct equality treats nulls as
    # equal, so a null key is a group of its own, and the stitching join
    # below can use the very partitioning of the per-segment window.
    part = [SEG, KEY] if keys else [SEG]
    if keys:
        prepared = prepared.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    range_cols = [*[F.col(k).asc_nulls_last() for k in keys], *order_exprs]
    # Without an explicit count, adaptive execution merges neighbouring
    # ranges up to its advisory partition size, so segments stay bounded in
    # bytes at any scale (merging keeps ranges in order).
    ranged = (prepared.repartitionByRange(partitions, *range_cols) if partitions
              else prepared.repartitionByRange(*range_cols))
    ranged = ranged.withColumn(SEG, F.spark_partition_id()).checkpoint(eager=True)

    w = Window.partitionBy(*part).orderBy(*order_exprs)
    local = ranged.withColumn(LPOS, F.row_number().over(w))
    lag_struct = F.struct(*[F.col(c) for c in lag_cols]) if lag_cols else None
    lead_struct = F.struct(*[F.col(c) for c in lead_cols]) if lead_cols else None
    if lag_struct is not None:
        local = local.withColumn("_lag_local", F.lag(lag_struct).over(w))
    if lead_struct is not None:
        local = local.withColumn("_lead_local", F.lead(lead_struct).over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in running_sums:
        local = local.withColumn(f"_rs_{name}", F.sum(sum_tmp[name]).over(running))
    for name in running_max:
        local = local.withColumn(f"_rm_{name}", F.max(max_tmp[name]).over(running))

    aggs = [F.count(F.lit(1)).alias("_segn")]
    if lag_struct is not None:
        aggs.append(F.max_by(lag_struct, F.col(LPOS)).alias("_seg_last"))
    if lead_struct is not None:
        aggs.append(F.min_by(lead_struct, F.col(LPOS)).alias("_seg_first"))
    for name in running_sums:
        aggs.append(F.sum(sum_tmp[name]).alias(f"_segsum_{name}"))
    for name in running_max:
        aggs.append(F.max(max_tmp[name]).alias(f"_segmax_{name}"))
    summary = local.groupBy(*part).agg(*aggs)

    # One row per (segment, key): a hot key has at most one row per segment.
    ws = Window.partitionBy(KEY).orderBy(SEG) if keys else Window.orderBy(SEG)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_segn").over(before), F.lit(0)))
    for name in running_sums:
        summary = summary.withColumn(f"_offsum_{name}",
                                     F.coalesce(F.sum(f"_segsum_{name}").over(before), F.lit(0)))
    for name in running_max:
        summary = summary.withColumn(f"_offmax_{name}", F.max(f"_segmax_{name}").over(before))
    if lag_struct is not None:
        summary = summary.withColumn("_prev_last", F.lag("_seg_last").over(ws))
    if lead_struct is not None:
        summary = summary.withColumn("_next_first", F.lead("_seg_first").over(ws))
        if wrap_lead:
            whole = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            summary = summary.withColumn("_key_first", F.first("_seg_first").over(whole))
    summary = summary.drop(*[c for c in summary.columns
                             if c in ("_seg_last", "_seg_first") or c.startswith("_segsum_")
                             or c.startswith("_segmax_")])

    out = local.join(summary, part)
    if position:
        out = out.withColumn(position, (F.col("_off") + F.col(LPOS)).cast("long"))
    if lag_struct is not None:
        out = out.withColumn("_prev", F.when(F.col(LPOS) == 1, F.col("_prev_last"))
                             .otherwise(F.col("_lag_local")))
    if lead_struct is not None:
        at_end = F.col(LPOS) == F.col("_segn")
        nxt = F.col("_next_first")
        if wrap_lead:
            nxt = F.coalesce(nxt, F.col("_key_first"))
        out = out.withColumn("_next", F.when(at_end, nxt).otherwise(F.col("_lead_local")))
    for name in running_sums:
        out = out.withColumn(name, F.col(f"_offsum_{name}") + F.col(f"_rs_{name}"))
    for name in running_max:
        out = out.withColumn(name, F.greatest(F.col(f"_offmax_{name}"), F.col(f"_rm_{name}")))
    internal = [SEG, KEY, LPOS, "_lag_local", "_lead_local", "_segn", "_off", "_prev_last",
                "_next_first", "_key_first"]
    for name in running_sums:
        internal += [sum_tmp[name], f"_rs_{name}", f"_offsum_{name}"]
    for name in running_max:
        internal += [max_tmp[name], f"_rm_{name}", f"_offmax_{name}"]
    return out.drop(*[c for c in internal if c in out.columns])
