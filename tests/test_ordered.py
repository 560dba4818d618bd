"""The segmented ordered scan against plain windows, with a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_scan


def test_matches_window_with_hot_key(spark):
    rnd = random.Random(7)
    rows = [(i, "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 50),
             rnd.random()) for i in range(3000)]
    rows += [(3000 + i, None, i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, k string, t int, v double")
    got = ordered_scan(df, ["k"], [F.col("t").asc(), F.col("id").asc()], position="pos",
                       lag_cols=["v"], lead_cols=["id"], wrap_lead=True,
                       running_sums={"cs": F.col("v")}, running_max={"mx": F.col("t")},
                       partitions=6)
    w = Window.partitionBy("k").orderBy("t", "id")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    want = (df.withColumn("pos", F.row_number().over(w))
            .withColumn("prev", F.lag("v").over(w))
            .withColumn("nxt", F.coalesce(F.lead("id").over(w), F.first("id").over(full)))
            .withColumn("cs", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("mx", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    g = {r.id: (r.pos, None if r._prev is None else r._prev.v, r._next.id, round(r.cs, 9), r.mx)
         for r in got.collect()}
    e = {r.id: (r.pos, r.prev, r.nxt, round(r.cs, 9), r.mx) for r in want.collect()}
    assert g == e


def test_global_order_without_keys(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"))
    got = ordered_scan(df, [], [F.col("x").asc()], position="pos", partitions=5)
    assert all(r.pos == r.x + 1 for r in got.collect())
