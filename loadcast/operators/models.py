"""Demand models on Spark MLlib: design, split, scaling, fits, validation, registry.

The design is persisted once and every fit is a series of distributed jobs;
only model parameters and metrics reach the driver. Trees follow the library
defaults the demand models were tuned with (100 trees or stages, seed 42),
with the forest's depth capped, as MLlib requires a finite depth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.operators.cells import MOST_FEATURES, fold_errors, predict_held_out, side_by_side
from loadcast.operators.clean import SERIES_KEYS, day_bucket, series_order
from loadcast.operators.numbering import ROW_COUNT, ROW_NUMBER, number_rows
from loadcast.operators.report import regression_metrics
from loadcast.operators.stats import approx_percentiles

LAG_FEATURES = ("demand_lag_1h", "demand_lag_24h", "demand_lag_168h")
MODEL_ORDER = ("random_forest", "gradient_boosting", "linear_regression")
VALUES_PER_PARTITION = 5_000_000
NUMERIC = ("double", "float", "int", "bigint", "smallint", "tinyint")
# Never features: identifiers, time, the label and the raw demand columns.
EXCLUDED = ("record_id", "response_id", "datetime", "timestamp", "target", "ND", "TSD",
            "ENGLAND_WALES_DEMAND", "demand_mw", "value", "demand")


def lag_design(lagged: DataFrame, label: str = "ND", features: Sequence[str] = LAG_FEATURES) -> DataFrame:
    """Rows whose label and every lag feature are present."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return lagged.filter(cond)


def train_test_split(design: DataFrame, test_size: float = 0.2, by: str = "time",
                     keys: Sequence[str] = SERIES_KEYS, id_col: str = "record_id",
                     seed: int = 42, order: Sequence[Column] | None = None,
                     buckets=None) -> DataFrame:
    """Add ``split`` ('train' / 'test').

    ``by="time"``: per key, the last ceil(test_size * n) rows in series order
    are test. ``by="hash"``: a row is test when a seeded md5 of its id falls
    in the lowest ``test_size`` share, stable under any repartitioning.
    Also adds ``_rn``/``_n`` (position and size per key) for ``by="time"``.
    """
    if by == "hash":
        bucket = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string"))), 1, 8), 16, 10).cast("double")
        return design.withColumn("split", F.when(bucket / F.lit(float(16 ** 8)) < test_size, "test").otherwise("train"))
    if by != "time":
        raise ValueError("by must be 'time' or 'hash'")
    order = list(order) if order is not None else series_order()
    buckets = list(buckets) if buckets is not None else day_bucket()
    numbered = number_rows(design, keys, order, buckets, with_count=True)
    n_test = F.ceil(F.col(ROW_COUNT) * F.lit(test_size))
    return numbered.withColumn("split", F.when(F.col(ROW_NUMBER) > F.col(ROW_COUNT) - n_test, "test").otherwise("train"))


def assign_folds(train: DataFrame, folds: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``fold``: consecutive global positions dealt round-robin, so fold sizes differ by at most one.

    Needs ``_rn`` from the time split; global position = rows of earlier
    keys + ``_rn``, from a small per-key count table.
    """
    counts = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kn"))
    w = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_koff", F.coalesce(F.sum("_kn").over(w), F.lit(0))).drop("_kn")
    out = train.join(offsets, list(keys), "inner")
    pos = F.col("_koff") + F.col(ROW_NUMBER) - 1
    return out.withColumn("fold", F.pmod(pos, F.lit(folds)).cast("int")).drop("_koff")


def scaling_stats(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of mean and population deviation per column, over training rows."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return train.agg(*aggs)


def standard_scale(df: DataFrame, stats: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x - mean) / std with training statistics; a constant column is only centred."""
    out = {}
    for c in cols:
        mean = stats.select(f"{c}__mean").scalar()
        std = stats.select(f"{c}__std").scalar()
        out[f"{c}{suffix}"] = F.when(std == 0, F.col(c) - mean).otherwise((F.col(c) - mean) / std)
    return df.withColumns(out)


def _assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def random_forest(label: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> RandomForestRegressor:
    """Bootstrapped trees, every feature considered at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="predicted_demand",
                                 numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="all",
                                 bootstrap=True, subsamplingRate=1.0, seed=seed, cacheNodeIds=True)


def gradient_boost(label: str, stages: int = 100, max_depth: int = 3, rate: float = 0.1,
                   seed: int = 42) -> GBTRegressor:
    """Squared-loss boosting of shallow trees."""
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol="predicted_demand",
                        maxIter=stages, maxDepth=max_depth, stepSize=rate, lossType="squared",
                        subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed, cacheNodeIds=False,
                        checkpointInterval=10)


def linear(label: str, features_col: str = "features") -> LinearRegression:
    """Ordinary least squares with intercept, no regularisation."""
    return LinearRegression(featuresCol=features_col, labelCol=label, predictionCol="predicted_demand",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
                            solver="normal")


def model_pipeline(name: str, features: Sequence[str], label: str, **params) -> Pipeline:
    """Assembler (and scaler for the linear model) followed by the estimator."""
    stages = [_assembler(features, "raw_features" if name == "linear_regression" else "features")]
    if name == "random_forest":
        stages.append(random_forest(label, **params))
    elif name == "gradient_boosting":
        stages.append(gradient_boost(label, **params))
    elif name == "linear_regression":
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
        stages.append(linear(label))
    else:
        raise ValueError(f"unknown model {name}")
    return Pipeline(stages=stages)


def linear_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Intercept and coefficients of a fitted linear pipeline, for unscaled inputs."""
    lr = model.stages[-1]
    scaler = model.stages[-2] if len(model.stages) > 2 else None
    coef = list(lr.coefficients.toArray())
    intercept = float(lr.intercept)
    if scaler is not None:
        mean, std = list(scaler.mean.toArray()), list(scaler.std.toArray())
        raw = [c / s if s else 0.0 for c, s in zip(coef, std)]
        intercept -= sum(r * m for r, m in zip(raw, mean))
        coef = raw
    return [("intercept", float(intercept))] + [(f, float(c)) for f, c in zip(features, coef)]


def spread_by_size(design: DataFrame, least: int = 1) -> DataFrame:
    """The design in partitions of bounded size, ``least`` at least.

    Every partition of a fit holds statistics of all open tree nodes, so fits that run side
    by side want few partitions; a fit on its own wants one for each core.
    """
    return design.repartition(max(least, 1 + design.count() * len(design.columns) // VALUES_PER_PARTITION))


def order_by_leaf(design: DataFrame, features: Sequence[str], label: str, max_depth: int) -> DataFrame:
    """The design with the rows of each partition in the order of the leaves of one tree, fitted on 'train' rows.

    A forest's fit adds every row to statistics of one node in each tree. Its trees split much alike, so rows of
    neighbouring leaves change the same few statistics, which then stay in the processor's cache.
    """
    tree = DecisionTreeRegressor(labelCol=label, leafCol="_leaf", predictionCol="_predicted", maxDepth=max_depth)
    model = Pipeline(stages=[_assembler(features), tree]).fit(design.filter(F.col("split") == "train"))
    return model.transform(design).sortWithinPartitions("_leaf").select(*design.columns)


def fold_error(train: DataFrame, name: str, features: Sequence[str], label: str, fold: int,
               fold_col: str = "fold", **params) -> float:
    """MAE on one fold of a model fitted on the others."""
    model = model_pipeline(name, features, label, **params).fit(train.filter(F.col(fold_col) != fold))
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="predicted_demand", metricName="mae")
    return evaluator.evaluate(model.transform(train.filter(F.col(fold_col) == fold)))


def by_cells(name: str, features: Sequence[str]) -> bool:
    """Whether a model can be fitted on sums by cell, which take one pass over the rows."""
    return name != "linear_regression" and len(features) <= MOST_FEATURES


def fit_predict(design: DataFrame, name: str, features: Sequence[str], label: str, **params) -> DataFrame:
    """The 'test' rows of ``design`` with ``predicted_demand`` of a model fitted on its 'train' rows."""
    pipeline = model_pipeline(name, features, label, **params)
    if by_cells(name, features):
        return predict_held_out(design, pipeline.getStages()[-1], features, label)
    train, test = (design.filter(F.col("split") == part) for part in ("train", "test"))
    return pipeline.fit(train).transform(test)


def cross_validate(train: DataFrame, name: str, features: Sequence[str], label: str,
                   fold_col: str = "fold", folds: int = 5, parallelism: int = 8, **params) -> tuple[float, float]:
    """Mean and population deviation of the fold MAEs (folds given by ``fold_col``)."""
    if by_cells(name, features):
        errors = fold_errors(train, model_pipeline(name, features, label, **params).getStages()[-1], features, label, fold_col, folds)
    else:
        errors = side_by_side(lambda fold: fold_error(train, name, features, label, fold, fold_col, **params),
                              range(folds), parallelism)
    return fmean(errors), pstdev(errors)


@dataclass
class FittedModel:
    name: str
    model: PipelineModel
    features: list[str]
    metrics: dict[str, float]


def holdout_metrics(model: PipelineModel, test: DataFrame, label: str) -> dict[str, float]:
    """MAE, RMSE and R^2 on held-out rows (one aggregate job)."""
    pred = model.transform(test).withColumn("actual", F.col(label))
    row = regression_metrics(pred.withColumn("_all", F.lit(1)), keys=("_all",)).first()
    return {"mae": float(row["mae"]), "rmse": float(row["rmse"]), "r2": float(row["r2"])}


def model_leaderboard(design: DataFrame, features: Sequence[str], label: str,
                      models: Sequence[str] = MODEL_ORDER, folds: int = 5,
                      params: dict[str, dict] | None = None, parallelism: int = 8) -> tuple[DataFrame, list[FittedModel]]:
    """Fit each model on 'train' rows, score 'test' rows and cross-validate on 'train'.

    ``design`` needs ``split`` and ``fold`` columns. Returns the leaderboard
    (one row per model; ``is_best`` marks the lowest holdout MAE, ties in
    ``models`` order) and the fitted models. All fits, those of the folds too, share one
    persisted design, ``parallelism`` of them at a time.
    """
    params = params or {}
    spark = design.sparkSession
    cols = list(dict.fromkeys([*features, label, "split", "fold"]))
    data = spread_by_size(design.select(*cols))
    if "random_forest" in models:
        data = order_by_leaf(data, features, label, random_forest(label, **params.get("random_forest", {})).getMaxDepth())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = (data.filter(F.col("split") == part) for part in ("train", "test"))

    def fit(job: tuple[str, int | None]) -> FittedModel | float:
        name, fold = job
        own = params.get(name, {})
        if fold is not None:
            return fold_error(train, name, features, label, fold, **own)
        model = model_pipeline(name, features, label, **own).fit(train)
        return FittedModel(name, model, list(features), holdout_metrics(model, test, label))

    jobs = [(name, fold) for name in models for fold in (None, *range(folds))]
    try:
        done = dict(zip(jobs, side_by_side(fit, jobs, parallelism)))
    finally:
        data.unpersist()
    fitted = [done[name, None] for name in models]
    for m in fitted:
        errors = [done[m.name, fold] for fold in range(folds)]
        m.metrics |= {"cv_mae": fmean(errors), "cv_std": pstdev(errors)} if folds else {"cv_mae": math.nan, "cv_std": math.nan}
    best = min(range(len(fitted)), key=lambda i: (fitted[i].metrics["mae"], i))
    rows = [(m.name, m.metrics["mae"], m.metrics["rmse"], m.metrics["r2"], m.metrics["cv_mae"],
             m.metrics["cv_std"], i == best) for i, m in enumerate(fitted)]
    board = spark.createDataFrame(rows, "model_name string, mae double, rmse double, r2 double, "
                                        "cv_mae double, cv_std double, is_best boolean")
    return board, fitted


def feature_columns(df: DataFrame, exclude: Sequence[str] = (), label: str = "target") -> list[str]:
    """Numeric columns that can be features: not ids, time, label or raw demand."""
    skip = {c.lower() for c in (*EXCLUDED, *exclude, label)}
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC
            and f.name.lower() not in skip and not f.name.upper().startswith("SETTLEMENT")]


def training_matrix(table: DataFrame, label: str = "target", exclude: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Rows with a present label and the feature list, all-null features dropped.

    Which features are all-null is found with one aggregate over the table.
    """
    candidates = feature_columns(table, exclude, label)
    rows = table.filter(F.col(label).isNotNull())
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in candidates]).first() if candidates else {}
    features = [c for c in candidates if counts[c] > 0]
    return rows, features


def fill_features(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Missing feature values replaced by training medians, so that a short series cannot stop a fit."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(m)) for f, m in medians.items() if m is not None})


def training_medians(train: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Median of each feature over training rows (None for all-null), from sketches of fixed size."""
    got = {r["_col"]: r["median"] for r in approx_percentiles(train, [], features, {"median": 0.5}).collect()}
    return {f: got.get(f) for f in features}


REGISTRY = "models/registry"


def save_models(fitted: Sequence[FittedModel], board: DataFrame, root: str, run_ts: str,
                medians: dict[str, float]) -> DataFrame:
    """Save each pipeline under ``models/<run_ts>/<name>`` and append registry rows."""
    spark = board.sparkSession
    best = {r["model_name"]: r["is_best"] for r in board.select("model_name", "is_best").collect()}
    rows = []
    for m in fitted:
        path = f"{root.rstrip('/')}/models/{run_ts}/{m.name}"
        m.model.write().overwrite().save(path)
        rows.append((m.name, m.metrics["mae"], m.metrics["rmse"], m.metrics["r2"], m.metrics["cv_mae"],
                     m.metrics["cv_std"], list(m.features), {k: v for k, v in medians.items() if v is not None},
                     bool(best[m.name]), run_ts, path))
    reg = spark.createDataFrame(rows, "model_name string, mae double, rmse double, r2 double, cv_mae double, "
                                      "cv_std double, feature_columns array<string>, medians map<string,double>, "
                                      "is_best boolean, run_ts string, path string")
    reg = reg.withColumn("saved_at", F.to_timestamp(F.col("run_ts"), "yyyyMMdd_HHmmss"))
    reg.write.mode("append").parquet(f"{root.rstrip('/')}/{REGISTRY}")
    return reg


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{REGISTRY}")


def latest_model(registry: DataFrame) -> DataFrame:
    """The best-marked entry saved last (ties: greatest path); fails when there is none."""
    pick = F.max_by(F.struct(*registry.columns), F.struct("saved_at", "path"))
    best = registry.filter(F.col("is_best")).agg(pick.alias("_b"))
    checked = F.when(F.col("_b").isNull(), F.raise_error(F.lit("no model is marked best in the registry")))
    return best.select(F.coalesce(checked, F.col("_b")).alias("_b")).select("_b.*")


@dataclass
class LoadedModel:
    name: str
    path: str
    model: PipelineModel
    features: list[str]
    medians: dict[str, float]


def load_model(spark: SparkSession, root: str, path: str | None = None) -> LoadedModel:
    """Restore a saved pipeline with its name, feature order and training medians."""
    reg = read_registry(spark, root)
    entry = reg.filter(F.col("path") == path).limit(1) if path else latest_model(reg)
    row = entry.select("model_name", "path", "feature_columns", "medians").first()
    if row is None:
        raise FileNotFoundError(f"no registry entry for {path}")
    return LoadedModel(row["model_name"], row["path"], PipelineModel.load(row["path"]),
                       list(row["feature_columns"]), dict(row["medians"] or {}))


def score(loaded: LoadedModel, df: DataFrame, run_ts: str, fill: str = "training") -> DataFrame:
    """Predict with the stored feature order; nulls take the stored training medians.

    Keeps every input column and adds ``predicted_demand`` and
    ``prediction_timestamp``. A missing feature column raises.
    """
    missing = [f for f in loaded.features if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    if fill == "batch":
        batch = training_medians(df, loaded.features)
        medians = {**loaded.medians, **{k: v for k, v in batch.items() if v is not None}}
    else:
        medians = loaded.medians
    fills = {f: F.coalesce(F.col(f).cast("double"), F.lit(medians.get(f)).cast("double"))
             for f in loaded.features}
    inputs = F.struct(*[F.col(c) for c in df.columns]).alias("_inputs")
    scored = loaded.model.transform(df.select(inputs, *[fills[f].alias(f) for f in loaded.features]))
    scored = scored.select("_inputs.*", "predicted_demand")
    return scored.withColumn("prediction_timestamp", F.to_timestamp_ntz(F.lit(run_ts), F.lit("yyyyMMdd_HHmmss")))

