"""Training: tune three classifier families, evaluate, select and save.

Families and grids (grid points are named ``model__<param>=<value>``):

* logistic_regression: C in 0.1, 1, 10; balanced class weights; L2; up to
  1000 iterations.  Spark's objective is scaled by the weight sum, so
  ``regParam = 1 / (C * sum of weights)`` gives ``sum w * logloss + |b|^2 / 2C``.
* random_forest: 100 or 200 trees; depth 3, 6 or unlimited (Spark's maximum,
  30); square root of the feature count per split; balanced class weights.
* gradient_boosting: 50 or 100 stages; learning rate 0.05 or 0.1; depth 3.

Each grid point is scored by three-fold cross-validated exact ROC-AUC
(accuracy when the fold's training rows hold one class), preprocessing being
refitted on each fold's training rows.  Fits are submitted from a few driver
threads so Spark runs them concurrently.  The best point of each family is
refitted on all training rows and evaluated on the held-out rows; the family
with the best held-out ROC-AUC wins (earlier family on ties).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.metrics import classification_metrics, roc_auc
from riskfold.operators.preprocess import CustomerPreprocessor
from riskfold.operators.sampling import SEED, stratified_folds, stratified_split, with_class_weights
from riskfold.session import cut_lineage

FAMILIES = ("logistic_regression", "random_forest", "gradient_boosting")
GRIDS: dict[str, list[dict]] = {
    "logistic_regression": [{"C": c} for c in (0.1, 1.0, 10.0)],
    "random_forest": [
        {"max_depth": d, "n_estimators": n} for d in (3, 6, None) for n in (100, 200)
    ],
    "gradient_boosting": [
        {"learning_rate": lr, "n_estimators": n} for lr in (0.05, 0.1) for n in (50, 100)
    ],
}
WEIGHTED = {"logistic_regression": True, "random_forest": True, "gradient_boosting": False}
MAX_TREE_DEPTH = 30
FIT_THREADS = 16
# Some customer features are collinear, where a looser fit stops short of the optimum.
LOGISTIC_TOLERANCE = 1e-12
# Features that define the high-risk label, and the columns that repeat them.
LABEL_FEATURES = ("recency", "frequency", "monetary", "transaction_count", "total_value")


def grid_point_text(params: dict) -> str:
    return ",".join(f"model__{k}={params[k]}" for k in sorted(params))


def make_classifier(family: str, params: dict, weight_sum: float):
    if family == "logistic_regression":
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / (params["C"] * weight_sum),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=LOGISTIC_TOLERANCE,
            family="binomial",
        )
    if family == "random_forest":
        depth = params["max_depth"]
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            numTrees=params["n_estimators"],
            maxDepth=MAX_TREE_DEPTH if depth is None else depth,
            featureSubsetStrategy="sqrt",
            seed=SEED,
        )
    if family == "gradient_boosting":
        return GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxIter=params["n_estimators"],
            stepSize=params["learning_rate"],
            maxDepth=3,
            lossType="logistic",
            seed=SEED,
        )
    raise ValueError(f"unknown family {family!r}")


def _prepared(train: DataFrame):
    """Fit preprocessing on ``train``; return (preprocessor, persisted vectors, weight sum).

    Vectors are dealt out by customer, so a fit does not depend on how its
    input was laid out; adaptive execution sizes the partitions.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pre = CustomerPreprocessor().fit(train)
    finally:
        train.unpersist()
    weighted = with_class_weights(train)
    vectors = pre.transform(weighted).select("CustomerId", "label", "weight", "features")
    weight_sum = weighted.agg(F.sum("weight")).first()[0]
    vectors = vectors.repartition("CustomerId").persist(StorageLevel.MEMORY_AND_DISK)
    return pre, vectors, float(weight_sum)


def fit_pipeline(
    pre: CustomerPreprocessor, vectors: DataFrame, weight_sum: float, family: str, params: dict
) -> PipelineModel:
    """Preprocessing stages plus one fitted classifier as a single model."""
    clf = make_classifier(family, params, weight_sum).fit(vectors)
    return PipelineModel(stages=[*pre.model.stages, clf])


def class_one_probability() -> Column:
    """Probability of label 1; a model that saw only label 0 gives it none."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def positive_probability(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    out = model.transform(rows)
    return out.select(*keep, class_one_probability().alias("probability"))


def fit_and_score_test(split: DataFrame, family: str, params: dict) -> DataFrame:
    """Fit on the 'train' rows (preprocessing fitted there), score the 'test' rows."""
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    pre, vectors, wsum = _prepared(train)
    try:
        model = fit_pipeline(pre, vectors, wsum, family, params)
        return cut_lineage(positive_probability(model, test, ["CustomerId", "label"]))
    finally:
        vectors.unpersist()


def logistic_coefficients(labelled: DataFrame, C: float = 1.0) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression on all rows."""
    pre, vectors, weight_sum = _prepared(labelled)
    try:
        model = make_classifier("logistic_regression", {"C": C}, weight_sum).fit(vectors)
    finally:
        vectors.unpersist()
    rows = [(n, float(v)) for n, v in zip(pre.feature_names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return labelled.sparkSession.createDataFrame(rows, "feature_name string, coefficient double")


def boosting_prefix_scores(model, rows: DataFrame, n_trees: int) -> DataFrame:
    """``label`` and the margin of the first ``n_trees`` boosting stages.

    The margin orders rows exactly as the class-1 probability of the
    ``n_trees``-stage model does, which is all ROC-AUC needs; thresholded
    accuracy uses the probability ``1 / (1 + exp(-2 margin))``.
    """
    out = rows
    terms = []
    for k, (tree, weight) in enumerate(zip(model.trees[:n_trees], model.treeWeights[:n_trees])):
        tree = tree.copy().setFeaturesCol("features").setPredictionCol(f"_tree_{k}")
        out = tree.transform(out)
        terms.append(F.col(f"_tree_{k}") * F.lit(float(weight)))
    margin = terms[0]
    for t in terms[1:]:
        margin = margin + t
    return out.select("label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-2.0 * margin))).alias("probability"))


def _score_of(scored: DataFrame, single_class_train: bool) -> float:
    if single_class_train:
        return float(classification_metrics(scored).first()["accuracy"])
    return float(roc_auc(scored).first()["roc_auc"])


def grid_search_cv(folds: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Mean three-fold score of every grid point; ``is_best`` per family.

    Preprocessing is fitted once per fold on that fold's training rows; then
    every (fold, grid point) fit is submitted at once from a thread pool so
    Spark interleaves their jobs.
    """
    spark = folds.sparkSession
    folds = cut_lineage(folds)  # every fold's fits read it many times
    n_folds = int(folds.agg(F.max("fold")).first()[0]) + 1
    prepared = []
    try:

        def prepare(f):
            train = folds.where(F.col("fold") != f).drop("fold")
            valid = folds.where(F.col("fold") == f).drop("fold")
            single = train.select("label").distinct().count() < 2
            pre, vectors, wsum = _prepared(train)
            valid_vec = pre.transform(valid).select("label", "features").persist(
                StorageLevel.MEMORY_AND_DISK
            )
            return vectors, valid_vec, wsum, single

        with ThreadPoolExecutor(max_workers=n_folds) as pool:
            prepared.extend(pool.map(prepare, range(n_folds)))

        def run(job):
            f, fam, points = job
            vectors, valid_vec, wsum, single = prepared[f]
            if fam == "gradient_boosting":
                # One fit of the longest boosting run scores every shorter run
                # with the same learning rate: its first n trees are that model.
                longest = max(p["n_estimators"] for _, p in points)
                clf = make_classifier(fam, {**points[0][1], "n_estimators": longest}, wsum).fit(vectors)
                return [
                    (fam, i, _score_of(boosting_prefix_scores(clf, valid_vec, p["n_estimators"]), single))
                    for i, p in points
                ]
            (i, params), = points
            clf = make_classifier(fam, params, wsum).fit(vectors)
            scored = clf.transform(valid_vec).select(
                "label", class_one_probability().alias("probability")
            )
            return [(fam, i, _score_of(scored, single))]

        jobs = []
        for f in range(n_folds):
            for fam in families:
                points = list(enumerate(GRIDS[fam]))
                if fam == "gradient_boosting":
                    by_rate: dict[float, list] = {}
                    for i, p in points:
                        by_rate.setdefault(p["learning_rate"], []).append((i, p))
                    jobs += [(f, fam, group) for group in by_rate.values()]
                else:
                    jobs += [(f, fam, [pt]) for pt in points]
        # Longest fits first so the pool drains evenly.
        jobs.sort(key=lambda j: j[1] != "gradient_boosting")
        scores: dict[tuple[str, int], list[float]] = {}
        with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
            for result in pool.map(run, jobs):
                for fam, i, s in result:
                    scores.setdefault((fam, i), []).append(s)
    finally:
        for vectors, valid_vec, _, _ in prepared:
            vectors.unpersist()
            valid_vec.unpersist()
    rows = []
    for fam in families:
        means = [sum(scores[(fam, i)]) / len(scores[(fam, i)]) for i in range(len(GRIDS[fam]))]
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        for i, p in enumerate(GRIDS[fam]):
            rows.append((fam, grid_point_text(p), means[i], i == best))
    return spark.createDataFrame(
        rows, "family string, grid_point string, cv_score double, is_best boolean"
    )


def save_logistic_model(labelled: DataFrame, out_dir: str) -> None:
    """Fit preprocessing + weighted logistic regression (C = 1) on all rows.

    Writes ``model`` and, scored by the model as fitted, ``scores`` under
    ``out_dir``, beside the unlabelled ``customers``.
    """
    pre, vectors, wsum = _prepared(labelled)
    try:
        model = fit_pipeline(pre, vectors, wsum, "logistic_regression", {"C": 1.0})
    finally:
        vectors.unpersist()
    model.write().save(f"{out_dir}/model")
    positive_probability(model, labelled, ["CustomerId"]).write.parquet(f"{out_dir}/scores")
    labelled.drop("label").write.parquet(f"{out_dir}/customers")


def score_with_saved_model(spark: SparkSession, model_dir: str, customers: str, out_path: str) -> None:
    """Job of its own: load a model, score a stored customer table and write the probabilities."""
    scored = positive_probability(PipelineModel.load(model_dir), spark.read.parquet(customers), ["CustomerId"])
    scored.write.parquet(out_path)


def model_roundtrip(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Probabilities of the model as fitted and as a separate job gives them after loading it.

    That job runs in a session of its own and knows the model and the customers
    by their folders only.
    """
    spark = labelled.sparkSession
    save_logistic_model(labelled, out_dir)
    score_with_saved_model(spark.newSession(), f"{out_dir}/model", f"{out_dir}/customers", f"{out_dir}/reloaded")
    reloaded = spark.read.parquet(f"{out_dir}/reloaded").withColumnRenamed("probability", "reloaded_probability")
    return spark.read.parquet(f"{out_dir}/scores").join(reloaded, "CustomerId")


RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("selected", T.BooleanType()),
    ]
)


def train_and_select(
    labelled: DataFrame,
    out_dir: str,
    *,
    results_table: str | None = None,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Split, tune, evaluate and select; save the winner under ``out_dir``.

    ``labelled`` has ``CustomerId``, integer ``label`` and feature columns.
    Writes ``out_dir/best_model`` (preprocessing + classifier),
    ``out_dir/summary.json`` (name, score, metrics, parameters) and appends
    one row per family to ``results_table`` (default ``out_dir/results``).
    Returns one row per family with its best grid point and held-out metrics.
    """
    spark = labelled.sparkSession
    split = cut_lineage(stratified_split(labelled))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    cv = grid_search_cv(stratified_folds(train), families).where("is_best").collect()
    best_points = {r["family"]: r["grid_point"] for r in cv}
    pre, vectors, wsum = _prepared(train)
    test_one_class = test.select("label").distinct().count() < 2
    results = []
    models = {}
    try:
        def refit(fam):
            params = next(p for p in GRIDS[fam] if grid_point_text(p) == best_points[fam])
            model = fit_pipeline(pre, vectors, wsum, fam, params)
            scored = positive_probability(model, test, ["label"])
            m = classification_metrics(scored).first()
            auc = roc_auc(scored).first()["roc_auc"]
            metrics = {
                "accuracy": float(m["accuracy"]),
                "precision": float(m["precision"]),
                "recall": float(m["recall"]),
                "f1": float(m["f1"]),
                "roc_auc": float(auc),
            }
            return fam, params, metrics, model

        with ThreadPoolExecutor(max_workers=len(families)) as pool:
            for fam, params, metrics, model in pool.map(refit, families):
                models[fam] = model
                results.append((fam, params, metrics))
    finally:
        vectors.unpersist()
    key = "accuracy" if test_one_class else "roc_auc"
    winner = max(range(len(results)), key=lambda i: (results[i][2][key], -i))
    win_fam, win_params, win_metrics = results[winner]
    models[win_fam].write().save(f"{out_dir}/best_model")
    summary = {
        "name": win_fam,
        "score": win_metrics[key],
        "metrics": win_metrics,
        "params": {f"model__{k}": v for k, v in win_params.items()},
    }
    summary_df = spark.createDataFrame([(json.dumps(summary),)], "value string")
    summary_df.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/summary.json")

    run_id = uuid.uuid4().hex
    rows = [
        (
            run_id,
            fam,
            {f"model__{k}": str(v) for k, v in params.items()},
            met["accuracy"],
            met["precision"],
            met["recall"],
            met["f1"],
            met["roc_auc"],
            i == winner,
        )
        for i, (fam, params, met) in enumerate(results)
    ]
    table = results_table or f"{out_dir}/results"
    spark.createDataFrame(rows, RESULTS_SCHEMA).write.mode("append").parquet(table)
    out_rows = [
        (fam, grid_point_text(params), *[met[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")], i == winner)
        for i, (fam, params, met) in enumerate(results)
    ]
    return spark.createDataFrame(
        out_rows,
        "family string, grid_point string, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, selected boolean",
    )


def read_results(spark: SparkSession, results_table: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(results_table)


def run_train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job on the k-means-labelled modeling table.

    Writes the modeling table as CSV, the winning model, its JSON summary and
    the results table under a fresh folder of the shared root.
    """
    return train_from_transactions(spark, data_dir)[0]


def run_train_without_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job without the features that define the label.

    Its metrics tell how well the other features foresee the label, rather than
    that the label can be computed again.  The model is kept apart from those of
    the full job; ``features`` names the columns that it was given.
    """
    return train_from_transactions(spark, data_dir, exclude=LABEL_FEATURES, job="training_without_label_features")[0]


def without_features(labelled: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """``labelled`` without the named features; a name that is no feature is an error."""
    unknown = sorted(set(exclude) - set(feature_names(labelled)))
    if unknown:
        raise ValueError("not among the features: " + ", ".join(unknown))
    return labelled.drop(*exclude)


def feature_names(labelled: DataFrame) -> list[str]:
    return [c for c in labelled.columns if c not in ("CustomerId", "label")]


def train_from_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    results_table: str | None = None,
    exclude: Sequence[str] = (),
    job: str = "training",
) -> tuple[DataFrame, str]:
    """Run the training job; return (per-family results, output folder).

    Features in ``exclude`` are left out before anything is fitted; the results
    then list the features that were used.
    """
    from riskfold.plans.modeling import build_modeling_table, feature_target_split
    from riskfold.plans.tables import transaction_log
    from riskfold.session import output_path
    from riskfold.sources.csv_table import write_and_reload

    out_dir = output_path(spark, job)
    modeling = write_and_reload(
        build_modeling_table(transaction_log(spark, data_dir)), f"{out_dir}/modeling_table", replace=True
    )
    labelled = without_features(feature_target_split(modeling), exclude)
    results = train_and_select(labelled, out_dir, results_table=results_table)
    if exclude:
        used = F.array(*map(F.lit, feature_names(labelled)))
        results = results.select("family", used.alias("features"), *results.columns[1:])
    record = [(data_dir.rstrip("/"), f"{out_dir}/best_model", time.time())]
    spark.createDataFrame(record, "data_dir string, model_path string, trained_at double").coalesce(
        1
    ).write.mode("errorifexists").json(f"{out_dir}/source")
    return results, out_dir


def latest_trained_model(spark: SparkSession, data_dir: str) -> str | None:
    """Model path of the newest finished training run on ``data_dir``, if any."""
    from riskfold.session import shared_root

    pattern = f"{shared_root(spark)}/riskfold/training/*/source"
    try:
        runs = spark.read.schema("data_dir string, model_path string, trained_at double").json(pattern)
        best = (
            runs.where(F.col("data_dir") == data_dir.rstrip("/"))
            .orderBy(F.desc("trained_at"))
            .select("model_path")
            .first()
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return best[0] if best else None


def run_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training run appended to an empty results table; returns the table."""
    from riskfold.session import output_path

    table = output_path(spark, "training_results")
    train_from_transactions(spark, data_dir, results_table=table)
    return read_results(spark, table)
