"""Model scoring: add ``Risk_Score`` (class-1 probability) and ``Risk_Label``.

A *scorer* is any object with ``transform(df) -> df`` that adds a
``Risk_Score`` column, plus ``input_columns``.  Three kinds exist:

* :class:`TermsScorer` -- a fitted linear-logistic model given as data
  (one row per term), compiled into a single Catalyst expression, so
  scoring is a projection inside whole-stage codegen with no Python.
* :class:`PipelineScorer` -- a fitted Spark ML ``PipelineModel`` (or a saved
  path), optionally assembled from a separate preprocessor and classifier.
* :class:`PythonScorer` -- a caller's Python object with ``predict_proba``,
  run through Arrow-batched ``predict_batch_udf``.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from typing import Iterator, Tuple

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import nan_to_null

HIGH_RISK_THRESHOLD = 0.30
HIGH = "High Risk"
LOW = "Low Risk"
INTERCEPT = "(intercept)"


def risk_label(score: Column | str = "Risk_Score",
               threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """'High Risk' when the score is at least the threshold, else 'Low
    Risk'; a null or NaN score is 'Low Risk'."""
    s = nan_to_null(score)
    return F.when(s >= threshold, F.lit(HIGH)).otherwise(F.lit(LOW))


def is_high_risk(score: Column | str = "Risk_Score",
                 threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """Boolean, never null: score >= threshold."""
    return F.coalesce(nan_to_null(score) >= threshold, F.lit(False))


@dataclass(frozen=True)
class Term:
    term: str
    level: str | None
    weight: float
    fill: float | None


class TermsScorer:
    """Linear-logistic scorer: ``1 / (1 + exp(-z))`` with
    ``z = intercept + sum(weight * value) + sum(weight of matching levels)``.

    Numeric terms (no level) use the value, with NaN read as missing; a
    missing value takes the term's ``fill``, and without a fill the score is
    null.  Text terms add their weight when the raw value equals the level.
    A column the table lacks counts as missing.
    """

    def __init__(self, terms: list[Term]):
        self.terms = list(terms)
        self.intercept = sum(t.weight for t in self.terms if t.term == INTERCEPT)

    @classmethod
    def from_table(cls, terms_df: DataFrame, model_id: int = 1) -> "TermsScorer":
        """Load one model from a terms table (model_id, term, level, weight,
        fill).  Repeated identical term rows are one term."""
        rows = (terms_df.filter(F.col("model_id") == model_id)
                .select("term", "level", "weight", "fill").distinct().collect())
        if not rows:
            raise ValueError(f"model {model_id} has no terms")
        terms = []
        for r in sorted(rows, key=lambda r: (r.term, r.level or "", r.weight)):
            fill = None if r.fill is None or r.fill != r.fill else float(r.fill)
            terms.append(Term(r.term, r.level, float(r.weight), fill))
        return cls(terms)

    @property
    def input_columns(self) -> list[str]:
        seen = []
        for t in self.terms:
            if t.term != INTERCEPT and t.term not in seen:
                seen.append(t.term)
        return seen

    @property
    def numeric_columns(self) -> list[str]:
        return [c for c in self.input_columns
                if any(t.term == c and t.level is None for t in self.terms)]

    def contribution(self, column: str, value: Column | None) -> Column:
        """The part of ``z`` owed to one input column, given its value
        expression (``None`` when the table lacks the column)."""
        parts = []
        for t in self.terms:
            if t.term != column:
                continue
            if t.level is None:
                v = F.lit(None).cast("double") if value is None else nan_to_null(value)
                filled = F.coalesce(v, F.lit(t.fill).cast("double"))
                parts.append(filled * F.lit(t.weight))
            else:
                if value is None:
                    continue
                parts.append(F.when(value.cast("string") == F.lit(t.level), F.lit(t.weight))
                             .otherwise(F.lit(0.0)))
        if not parts:
            return F.lit(0.0)
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return total

    def linear_predictor(self, columns, overrides: dict[str, Column] | None = None) -> Column:
        """``z`` for a table with the given columns; ``overrides`` replaces the
        value expression of some inputs (used by permutation importance)."""
        overrides = overrides or {}
        z = F.lit(self.intercept)
        for col in self.input_columns:
            if col in overrides:
                value = overrides[col]
            elif col in columns:
                value = F.col(col)
            else:
                value = None
            z = z + self.contribution(col, value)
        return z

    def score_expr(self, columns, overrides: dict[str, Column] | None = None) -> Column:
        z = self.linear_predictor(columns, overrides)
        return (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).cast("double")

    def transform(self, df: DataFrame, output: str = "Risk_Score") -> DataFrame:
        return df.withColumn(output, self.score_expr(df.columns))


class PipelineScorer:
    """Scores with a fitted Spark ML ``PipelineModel``: the class-1 entry of
    its ``probability`` vector becomes ``Risk_Score``.  The pipeline must
    impute and index its own inputs so that no row is dropped."""

    def __init__(self, model, input_columns: list[str] | None = None,
                 probability_col: str = "probability"):
        from pyspark.ml import PipelineModel
        if isinstance(model, str):
            model = PipelineModel.load(model)
        self.model = model
        self.probability_col = probability_col
        self._inputs = input_columns

    @classmethod
    def from_parts(cls, preprocessor, classifier, input_columns=None) -> "PipelineScorer":
        """Assemble a separately stored preprocessor and classifier (objects
        or saved paths) into one pipeline.  Both are required."""
        from pyspark.ml import PipelineModel
        if preprocessor is None or classifier is None:
            raise ValueError("both a preprocessor and a classifier are required")
        if isinstance(preprocessor, str):
            preprocessor = PipelineModel.load(preprocessor)
        if isinstance(classifier, str):
            classifier = _load_classifier(classifier)
        return cls(PipelineModel(stages=[preprocessor, classifier]), input_columns)

    @property
    def input_columns(self) -> list[str]:
        if self._inputs is not None:
            return list(self._inputs)
        return pipeline_input_columns(self.model)

    def transform(self, df: DataFrame, output: str = "Risk_Score") -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        before = set(df.columns)
        out = self.model.transform(df)
        out = out.withColumn(output, vector_to_array(F.col(self.probability_col))[1])
        drop = [c for c in out.columns if c not in before and c != output]
        return out.drop(*drop)


def saved_class(path: str) -> str | None:
    """The class of the model saved at ``path``, without its package; None if none is."""
    from pyspark.errors import AnalysisException
    from pyspark.sql import SparkSession
    try:
        saved = SparkSession.getActiveSession().read.text(os.path.join(path, "metadata"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(saved.first()[0])["class"].rsplit(".", 1)[-1]


def _load_classifier(path: str):
    from pyspark.ml import classification
    name = saved_class(path)
    if not hasattr(classification, name or ""):
        raise ValueError(f"no classifier saved at {path}")
    return getattr(classification, name).load(path)


def pipeline_stages(model):
    """The stages of a fitted pipeline, those of pipelines within it included."""
    from pyspark.ml import PipelineModel
    if isinstance(model, PipelineModel):
        for s in model.stages:
            yield from pipeline_stages(s)
    else:
        yield model


INPUTS = "model_inputs"  # column in which a pipeline's first stage lists its inputs


def name_inputs(features: list[str]):
    """A first stage that keeps the order in which a model is given its features.

    Later stages take numbers and texts apart, and only fitted stages are saved."""
    from pyspark.ml.feature import SQLTransformer
    names = ", ".join("'" + f.replace("\\", "\\\\").replace("'", "\\'") + "'" for f in features)
    return SQLTransformer(statement=f"SELECT *, array({names}) AS `{INPUTS}` FROM __THIS__")


def pipeline_input_columns(model) -> list[str]:
    """Columns that a fitted pipeline reads and no stage of it produces.

    They come in the order that the pipeline itself names, if it does, else in
    that of the stages that read them."""
    read = _columns_read(model)
    first = next(pipeline_stages(model))
    if not (first.hasParam("statement") and f"AS `{INPUTS}`" in first.getStatement()):
        return read
    from pyspark.sql import SparkSession
    named = first.transform(SparkSession.getActiveSession().range(1)).first()[INPUTS]
    return [c for c in named if c in read]


def _columns_read(model) -> list[str]:
    produced, inputs = set(), []
    for stage in pipeline_stages(model):
        ins, outs = [], []
        for p in ("inputCol", "inputCols", "featuresCol"):
            if stage.hasParam(p) and stage.isDefined(stage.getParam(p)):
                v = stage.getOrDefault(stage.getParam(p))
                ins.extend(v if isinstance(v, list) else [v])
        for p in ("outputCol", "outputCols", "predictionCol", "probabilityCol",
                  "rawPredictionCol"):
            if stage.hasParam(p) and stage.isDefined(stage.getParam(p)):
                v = stage.getOrDefault(stage.getParam(p))
                outs.extend(v if isinstance(v, list) else [v])
        if stage.hasParam("statement"):  # an SQL stage names its columns in the text
            outs.extend(re.findall(r"AS `([^`]+)`", stage.getOrDefault("statement")))
        for c in ins:
            if c not in produced and c not in inputs:
                inputs.append(c)
        produced.update(outs)
    return inputs


class PythonScorer:
    """Wraps a caller's Python model exposing ``predict_proba(pandas_df)``.

    ``make_model`` builds the model; it runs once per task inside an
    iterator pandas UDF, and rows reach it in Arrow batches -- the
    vectorised slow path for models that cannot run on the JVM.
    """

    def __init__(self, make_model, input_columns: list[str]):
        self.make_model = make_model
        self._inputs = list(input_columns)

    @property
    def input_columns(self) -> list[str]:
        return list(self._inputs)

    def transform(self, df: DataFrame, output: str = "Risk_Score") -> DataFrame:
        names = list(self._inputs)
        make_model = self.make_model

        @F.pandas_udf(T.DoubleType())
        def predict(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            import numpy as np
            model = make_model()
            for cols in batches:
                frame = pd.DataFrame({n: c for n, c in zip(names, cols)})
                yield pd.Series(np.asarray(model.predict_proba(frame))[:, 1].astype("float64"))

        return df.withColumn(output, predict(*[F.col(c) for c in names]))


def score(df: DataFrame, scorer, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Always (re)score, then label."""
    out = scorer.transform(df.drop("Risk_Score", "Risk_Label") if "Risk_Score" in df.columns else df)
    out = out.withColumn("Risk_Score", nan_to_null("Risk_Score"))
    return out.withColumn("Risk_Label", risk_label("Risk_Score", threshold))


def ensure_risk(df: DataFrame, scorer=None, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Score only when the table has no ``Risk_Score`` column; always
    rewrite ``Risk_Label``.  A stored score is kept (NaN becomes null) and
    never refilled, so running this twice changes nothing."""
    if "Risk_Score" in df.columns:
        out = df.withColumn("Risk_Score", nan_to_null("Risk_Score"))
    else:
        if scorer is None:
            raise ValueError("the table has no Risk_Score column and no scorer was given")
        out = scorer.transform(df).withColumn("Risk_Score", nan_to_null("Risk_Score"))
    return out.withColumn("Risk_Label", risk_label("Risk_Score", threshold))
