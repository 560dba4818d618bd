"""Mix sources to target weights by capped water-filling.

Each source gets a share of a budget in proportion to its weight, but no more
than a maximum number of epochs over its own content; what a full source can't
take flows to the others.  Documents are then repeated whole, and the fraction
of an epoch that is left goes to documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import ordered_scan
from riskloom.session import job_dir


def fill_targets(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    Clamping sources one after another and sharing out their excess ends at a
    water level: the targets are ``min(cap, level * weight)``.  In order of
    ``cap / weight`` the full sources come first, so running sums give the
    level that each prefix of full sources would leave, and the right one is
    where the next source no longer fills up.  ``budget`` is an aggregate over
    the sources, such as ``1.5 * sum(source_size)``; a budget beyond all caps
    fills every source.  Weights must be positive.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    capped = sources.withColumn("cap", cap).withColumn("full_at", cap / F.col("weight"))
    ranked = ordered_scan(capped, [], [F.col("full_at").asc(), F.col("source").asc_nulls_last()],
                          position=None, running_sums={"caps": F.col("cap"), "weights": F.col("weight").cast("double")})
    total = capped.agg(budget.alias("budget"), F.sum("weight").alias("weight_sum"), F.sum("cap").alias("cap_sum"))
    # One row of totals, so the cross join only adds columns.
    ranked = ranked.crossJoin(F.broadcast(total))
    spare = F.col("budget") - (F.col("caps") - F.col("cap"))
    open_weight = F.col("weight_sum") - (F.col("weights") - F.col("weight"))
    level = ranked.filter(spare <= F.col("full_at") * open_weight).agg(F.max(spare / open_weight).alias("level"))
    return (capped.crossJoin(F.broadcast(level))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select(*sources.columns, "target"))


def repeat_documents(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and ``repeats``.

    ``docs`` has ``doc_id``, ``source`` and ``size``; other columns are kept,
    but for those with the names of added ones.
    A source's documents are all taken as often as whole epochs fit into the
    target.  One more time are taken the first in an order seeded by ``seed``,
    up to the document at which the target is reached; it is in if at least
    half of it fits; no document is taken more often than the target's epochs,
    rounded up.  The same rows and seed give the same mix.  Repeated rows
    with one ``doc_id`` stand at one place of the order.
    """
    docs = docs.drop("source_size", "target", "repeats")
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "mixture")
    order = F.xxhash64(F.lit(seed), "doc_id")
    aims = targets.select("source", "source_size", "target",
                          F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                          .otherwise(0).alias("epochs"))
    slim = docs.select("source", "size", order.alias("place"))
    running = ordered_scan(slim, ["source"], [F.col("place").asc()], position=None,
                           running_sums={"reached": F.col("size")})
    aim = F.col("target") - F.col("epochs") * F.col("source_size")
    last = (running.join(aims.withColumnRenamed("source", "aim_source"), F.col("source").eqNullSafe(F.col("aim_source")))
            .filter((aim > 0) & (F.col("reached") - F.col("size") / 2 <= aim))
            .groupBy("source").agg(F.max("place").alias("last_place")))
    aims = (aims.join(last.withColumnRenamed("source", "last_source"),
                      F.col("source").eqNullSafe(F.col("last_source")), "left")
            .select(F.col("source").alias("_aim_source"), "source_size", "target",
                    F.col("epochs").alias("_epochs"), F.col("last_place").alias("_last_place")))
    # Of a written table the size is known: if it is small, Spark sends it to the
    # documents, which then stay where they are.
    aims.write.parquet(f"{folder}/aims")
    aims = spark.read.parquet(f"{folder}/aims")
    extra = F.when(order <= F.col("_last_place"), 1).otherwise(0)
    return (docs.join(aims, F.col("source").eqNullSafe(F.col("_aim_source")))
            .select(*docs.columns, "source_size", "target", (F.col("_epochs") + extra).cast("int").alias("repeats")))


def mix_by_rank(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """Mix all ``docs``, giving ``weights`` in turn to the sources by name.

    Sources are ordered by code point with null last.  Together they get
    ``share`` times the size of all documents.  See :func:`repeat_documents`
    for the columns needed and added.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ordered_scan(sources, [], [F.col("source").asc_nulls_last()], position="rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    targets = fill_targets(ranked.select("source", "source_size", turn.alias("weight")),
                           share * F.sum("source_size"), max_epochs)
    return repeat_documents(docs, targets, seed)
