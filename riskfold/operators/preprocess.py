"""Model preprocessing: median imputation + standardisation for numeric
features, most-frequent imputation + one-hot encoding for categorical ones.

Statistics are computed with SQL aggregates (the exact median, population
standard deviation after imputation, mode with ties to the smallest value)
and frozen into built-in ``pyspark.ml`` stages -- a ``SQLTransformer`` with
literal statistics, ``StringIndexer`` and ``OneHotEncoder`` -- so the fitted
preprocessing saves, loads and runs on streams like any Spark ML model.
Features named ``num__<col>`` come first, then ``cat__<col>_<value>``.
A feature that is entirely missing at fit time is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.ordinals import approx_quantiles, exact_quantiles
from riskfold.operators.profiling import long_values

NUMERIC_FEATURES = (
    "total_amount",
    "avg_amount",
    "transaction_count",
    "std_amount",
    "total_value",
    "avg_value",
    "frequency",
    "monetary",
    "recency",
    "most_common_CountryCode",
    "most_common_PricingStrategy",
)
CATEGORICAL_FEATURES = (
    "most_common_CurrencyCode",
    "most_common_ProviderId",
    "most_common_ProductId",
    "most_common_ProductCategory",
    "most_common_ChannelId",
)
FEATURES_COL = "features"
# Put before every category, since empty text is a value but no valid category name.
MARK = "="


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_double(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numeric_medians(df: DataFrame, cols: Sequence[str], *, exact: bool = True) -> dict[str, float]:
    """Median of each column's non-null values; all-null columns are absent."""
    if not cols:
        return {}
    longv = long_values(df, cols, "feature", numeric=True)
    quant = exact_quantiles if exact else approx_quantiles
    rows = quant(longv, "feature", "value", [0.5], names=["median"]).collect()  # one per column
    return {r["feature"]: float(r["median"]) for r in rows if r["n"]}


def imputed_scaling(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float, bool]]:
    """Mean, population std and constancy of each column after median imputation."""
    cols = list(medians)
    if not cols:
        return {}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in cols}
    row = df.agg(
        # The mean of equal values may miss them by a rounding error.
        *[
            F.when(F.min(filled[c]) == F.max(filled[c]), F.min(filled[c])).otherwise(F.avg(filled[c])).alias(f"m{i}")
            for i, c in enumerate(cols)
        ],
        *[F.stddev_pop(filled[c]).alias(f"s{i}") for i, c in enumerate(cols)],
        *[(F.min(filled[c]) == F.max(filled[c])).alias(f"k{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (float(row[f"m{i}"]), float(row[f"s{i}"]), bool(row[f"k{i}"])) for i, c in enumerate(cols)}


def most_frequent(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Most frequent non-null value per column (ties: smallest); all-null columns absent."""
    if not cols:
        return {}
    row = df.agg(*[F.mode(c, deterministic=True).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"v{i}"] for i, c in enumerate(cols) if row[f"v{i}"] is not None}


def numeric_sql(medians: dict, scaling: dict) -> list[str]:
    """``num__<col>`` expressions: impute, then z-score (constant columns: x - value)."""
    out = []
    for c, med in medians.items():
        mean, std, constant = scaling[c]
        x = f"coalesce(CAST({sql_ident(c)} AS DOUBLE), {sql_double(med)})"
        if constant:
            expr = f"({x} - {sql_double(mean)})"
        else:
            expr = f"(({x} - {sql_double(mean)}) / {sql_double(std)})"
        out.append(f"{expr} AS {sql_ident('num__' + c)}")
    return out


def categorical_sql(fills: dict) -> list[str]:
    return [
        f"concat('{MARK}', coalesce(CAST({sql_ident(c)} AS STRING), {sql_string(v)})) AS {sql_ident('_imp__' + c)}"
        for c, v in fills.items()
    ]


class CustomerPreprocessor:
    """Fit on customer rows, then transform any rows with the same columns.

    ``model`` is a ``PipelineModel`` appending the assembled ``features``
    vector; ``feature_names`` names its slots in order.
    """

    def __init__(
        self,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        *,
        exact_median: bool = True,
    ) -> None:
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.exact_median = exact_median
        self.model: PipelineModel | None = None
        self.feature_names: list[str] = []
        self.medians: dict = {}
        self.scaling: dict = {}
        self.fills: dict = {}

    def fit(self, df: DataFrame) -> "CustomerPreprocessor":
        numeric = [c for c in self.numeric if c in df.columns]
        categorical = [c for c in self.categorical if c in df.columns]
        self.medians = numeric_medians(df, numeric, exact=self.exact_median)
        self.medians = {c: self.medians[c] for c in numeric if c in self.medians}
        self.scaling = imputed_scaling(df, self.medians)
        fills = most_frequent(df, categorical)
        self.fills = {c: fills[c] for c in categorical if c in fills}
        selects = numeric_sql(self.medians, self.scaling) + categorical_sql(self.fills)
        stages = [SQLTransformer(statement="SELECT *, " + ", ".join(selects) + " FROM __THIS__")]
        cat_cols = list(self.fills)
        if cat_cols:
            stages += [
                StringIndexer(
                    inputCols=[f"_imp__{c}" for c in cat_cols],
                    outputCols=[f"_idx__{c}" for c in cat_cols],
                    stringOrderType="alphabetAsc",
                    handleInvalid="keep",
                ),
                OneHotEncoder(
                    inputCols=[f"_idx__{c}" for c in cat_cols],
                    outputCols=[f"_ohe__{c}" for c in cat_cols],
                    # The indexer's extra "unseen" slot is the one dropped, so
                    # unseen values encode as all zeros.
                    dropLast=True,
                ),
            ]
        stages.append(
            VectorAssembler(
                inputCols=[f"num__{c}" for c in self.medians] + [f"_ohe__{c}" for c in cat_cols],
                outputCol=FEATURES_COL,
            )
        )
        self.model = Pipeline(stages=stages).fit(df)
        self.feature_names = preprocess_feature_names(self.model)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            raise RuntimeError("CustomerPreprocessor.transform called before fit")
        return self.model.transform(df)


def preprocess_feature_names(model: PipelineModel) -> list[str]:
    """Slot names of the assembled vector of a fitted preprocessing model."""
    names: list[str] = []
    indexer = next((s for s in model.stages if hasattr(s, "labelsArray")), None)
    assembler = model.stages[-1]
    labels = {}
    if indexer is not None:
        for col, labs in zip(indexer.getInputCols(), indexer.labelsArray):
            labels[col[len("_imp__"):]] = [value[len(MARK):] for value in labs]
    for col in assembler.getInputCols():
        if col.startswith("num__"):
            names.append(col)
        else:
            feat = col[len("_ohe__"):]
            names += [f"cat__{feat}_{v}" for v in labels[feat]]
    return names


def long_features(
    transformed: DataFrame, feature_names: Sequence[str], key: str = "CustomerId"
) -> DataFrame:
    """``(key, feature_name, position, value)`` rows of the features vector."""
    from pyspark.ml.functions import vector_to_array

    names = F.array(*[F.lit(n) for n in feature_names])
    return transformed.select(
        key,
        F.posexplode(F.arrays_zip(names.alias("n"), vector_to_array(FEATURES_COL).alias("v"))).alias(
            "position", "_nv"
        ),
    ).select(
        key,
        F.col("_nv.n").alias("feature_name"),
        F.col("position").cast("int").alias("position"),
        F.col("_nv.v").alias("value"),
    )
