"""Boosted trees of a fitted Spark ML pipeline, as a SQL expression and explained.

A pipeline fills numbers and turns text into ordinal numbers before its trees
see them.  Here the splits are led back to the table's own columns, so scoring
needs no feature vectors, and a feature's effect is found from the trees' paths
rather than by trying out sets of features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import ImputerModel, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.scoring import pipeline_stages

SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class EncodedInput:
    """A slot of the feature vector: a filled number, or the ordinal of a text."""

    column: str
    fill: float | None = None
    labels: tuple[str, ...] | None = None

    def at_most(self, threshold: float) -> Column:
        """Whether the encoded value of a row is at most ``threshold``."""
        if self.labels is None:
            return F.coalesce(nan_to_null(self.column), F.lit(self.fill)) <= threshold
        if threshold >= len(self.labels):  # missing and unseen texts come last
            return F.lit(True)
        known = self.labels[:math.floor(threshold) + 1]
        return F.coalesce(F.col(self.column).isin(*known), F.lit(False)) if known else F.lit(False)


def encoded_inputs(model: PipelineModel) -> list[EncodedInput]:
    """The table column behind every slot of the assembled feature vector."""
    found: dict[str, EncodedInput] = {}
    for stage in pipeline_stages(model):
        if isinstance(stage, ImputerModel):
            fills = stage.surrogateDF.first()
            found |= {out: EncodedInput(c, fill=fills[c]) for c, out in zip(stage.getInputCols(), stage.getOutputCols())}
        elif isinstance(stage, StringIndexerModel):
            found |= {out: EncodedInput(c, labels=tuple(labels))
                      for c, out, labels in zip(stage.getInputCols(), stage.getOutputCols(), stage.labelsArray)}
        elif isinstance(stage, SQLTransformer):
            copies = re.findall(r"CAST\(`([^`]+)` AS DOUBLE\) AS `([^`]+)`", stage.getStatement())
            found |= {out: found[c] for c, out in copies}
        elif isinstance(stage, VectorAssembler):
            return [found[c] for c in stage.getInputCols()]
    raise ValueError("the pipeline assembles no feature vector")


def parse_tree(text: str):
    """A tree's printed form as nested (slot, threshold, at most, above), or a leaf's value."""
    lines = iter(text.splitlines()[1:])

    def node():
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return float(line.removeprefix("Predict:"))
        split = SPLIT.fullmatch(line)
        if split is None:
            raise ValueError(f"no threshold on an ordered value: {line}")
        below = node()
        next(lines)  # the "Else" of this split
        return int(split[1]), float(split[2]), below, node()

    return node()


class BoostedTrees:
    """The log-odds of a fitted pipeline whose last stage is a GBT classifier.

    A scorer like the others: ``transform`` adds ``Risk_Score``."""

    def __init__(self, model: PipelineModel):
        stages = list(pipeline_stages(model))
        if not isinstance(stages[-1], GBTClassificationModel):
            raise ValueError("the model does not end in boosted trees")
        self.inputs = encoded_inputs(model)
        self.preprocessor = PipelineModel(stages=stages[:-1])
        # The classifier's probability is logistic in twice the weighted sum.
        self.trees = [(2 * w, parse_tree(t.toDebugString)) for t, w in zip(stages[-1].trees, stages[-1].treeWeights)]

    @property
    def input_columns(self) -> list[str]:
        return [i.column for i in self.inputs]

    def log_odds(self) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            slot, threshold, below, above = node
            return F.when(self.inputs[slot].at_most(threshold), value(below)).otherwise(value(above))

        return sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))

    def transform(self, df: DataFrame, output: str = "Risk_Score") -> DataFrame:
        return df.withColumn(output, 1 / (1 + F.exp(-self.log_odds())))

    def leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
        """Each leaf's share of the log-odds, with the range (above, up to) of
        every slot that leads to it."""
        def walk(node, ranges):
            if isinstance(node, float):
                yield node, ranges
                return
            slot, threshold, below, above = node
            low, high = ranges.get(slot, (-math.inf, math.inf))
            yield from walk(below, ranges | {slot: (low, min(high, threshold))})
            yield from walk(above, ranges | {slot: (max(low, threshold), high)})

        for weight, tree in self.trees:
            for value, ranges in walk(tree, {}):
                yield weight * value, ranges

    def encoded(self, df: DataFrame) -> DataFrame:
        """``df`` with its ``slots``, an array of encoded inputs."""
        slots = vector_to_array(F.col("features")).alias("slots")
        return self.preprocessor.transform(df).select(*df.columns, slots)


def within(values: np.ndarray, ranges: dict[int, tuple[float, float]]) -> np.ndarray:
    """Per row, the set of slots in their range, as bits in the order of ``ranges``."""
    bits = np.zeros(len(values), np.int64)
    for place, (slot, (low, high)) in enumerate(ranges.items()):
        # NaN goes the way of large values, as in the trees.
        inside = ~(values[:, slot] <= low) & ((values[:, slot] <= high) | (high == math.inf))
        bits |= inside.astype(np.int64) << place
    return bits


def leaf_effects(value: float, size: int, background: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf's slots, for every set of slots that a row has in range.

    ``background`` holds the share of background rows with each set.  A leaf
    counts once each slot comes from a side that has it in range.  Over all
    orders of the features that differ, a slot that only the row has in range
    is the last one needed with the weight below, and one that only the
    background row has is the first to spoil it."""
    effects, full = np.zeros((1 << size, size)), (1 << size) - 1
    for own, other in product(range(1 << size), np.flatnonzero(background).tolist()):
        if own | other != full:
            continue
        mine, theirs = own & ~other, other & ~own
        m, t = mine.bit_count(), theirs.bit_count()
        for place in range(size):
            if mine >> place & 1:
                effects[own, place] += value * background[other] * math.factorial(m - 1) * math.factorial(t) / math.factorial(m + t)
            elif theirs >> place & 1:
                effects[own, place] -= value * background[other] * math.factorial(m) * math.factorial(t - 1) / math.factorial(m + t)
    return effects


def shapley_values(model: BoostedTrees, rows: DataFrame, background: DataFrame, keep: list[str]) -> DataFrame:
    """What each input adds to the log-odds of every row: ``keep``, ``feature``,
    ``effect``, the row's ``log_odds`` and their mean over ``background``, ``base``.

    The value of a set of known features is the mean log-odds with all others
    taken from a background row.  ``effect`` averages the change that a feature
    brings over all orders, exactly: a leaf depends on few features, and on the
    background only through how many of its rows have which of them in range.
    ``background`` is collected, so hand over a sample of fixed size."""
    known = np.array([r[0] for r in model.encoded(background).select("slots").collect()], dtype=float).reshape(-1, len(model.inputs))
    if not len(known):
        raise ValueError("no background rows")
    tables, base = [], 0.0
    for value, ranges in model.leaves():
        shares = np.bincount(within(known, ranges), minlength=1 << len(ranges)) / len(known)
        base += value * shares[-1]
        tables.append((value, ranges, leaf_effects(value, len(ranges), shares)))
    width = len(model.inputs)

    @F.pandas_udf("log_odds double, effects array<double>")
    def explain(slots: pd.Series) -> pd.DataFrame:
        values = np.array(slots.tolist(), dtype=float).reshape(-1, width)
        effects, log_odds = np.zeros(values.shape), np.zeros(len(values))
        for value, ranges, table in tables:
            own = within(values, ranges)
            log_odds += value * (own == (1 << len(ranges)) - 1)
            effects[:, list(ranges)] += table[own]
        return pd.DataFrame({"log_odds": log_odds, "effects": list(effects)})

    names = F.array(*[F.lit(i.column) for i in model.inputs])
    found = model.encoded(rows).select(*keep, explain("slots").alias("found"))
    return found.select(*keep, "found.log_odds", F.inline(F.arrays_zip(names.alias("feature"), F.col("found.effects").alias("effect")))).select(
        *keep, "feature", "effect", "log_odds", F.lit(base).alias("base"))
