"""Model features: population-deviation scaling, ordinal encoding, assembly and the split.

Fitting reads the data once per transform and yields a small model: eight
(mean, std) pairs and the sorted category list of each text feature.  That
model is turned into plain SQL expressions, so applying it is a projection
in generated code, and the same text is stored with a saved pipeline
(``SQLTransformer``) to score later data identically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.sql_text import quote_ident, sql_string
from carelane.schema import FEATURES, MISSING_TEXT, SCALED_FEATURES, TEXT_FEATURES

# Largest total number of categories an encoder may hold as literals.
MAX_CATEGORIES = 200_000
SPLIT_SEED = 1
TEST_SHARE = 0.30
_SPLIT_BUCKETS = 1_000_000


def _filled_number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _filled_text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(MISSING_TEXT))


def _moments(column: str) -> tuple[Column, Column]:
    """Mean and population deviation of a count feature, NULL as 0.

    Both come from exact integer sums, so they are the same to the last digit however the rows are
    dealt out.
    """
    x = F.coalesce(F.col(column).cast("decimal(19,0)"), F.lit(0).cast("decimal(19,0)"))
    n, total, squares = F.count(F.lit(1)).cast("double"), F.sum(x), F.sum((x * x).cast("decimal(28,0)"))
    mean = total.cast("double") / n
    spread = F.count(F.lit(1)).cast("decimal(10,0)") * squares.cast("decimal(27,0)") - (total * total).cast("decimal(38,0)")
    return mean, F.sqrt(spread.cast("double")) / n


def fit_standard_scaler(history: DataFrame, columns=SCALED_FEATURES) -> DataFrame:
    """(column_name, mean, std) with the population deviation; NULL counts as 0."""
    aggs = []
    for c in columns:
        mean, deviation = _moments(c)
        aggs += [mean.alias(f"{c}__mean"), deviation.alias(f"{c}__std")]
    wide = history.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {rows}) as (column_name, mean, std)")


def fit_ordinal_encoder(history: DataFrame, columns=TEXT_FEATURES) -> DataFrame:
    """(feature, category, code): 0-based rank of each distinct value in code-point order.

    NULL counts as ``unknown``.  Spark compares strings by their UTF-8 bytes,
    which orders them by code point, upper case before lower case.
    """
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, '{MISSING_TEXT}')" for c in columns)
    cells = history.selectExpr(f"stack({len(columns)}, {pairs}) as (feature, category)")
    distinct = cells.distinct()
    w = Window.partitionBy("feature").orderBy("category")
    return distinct.select("feature", "category", (F.dense_rank().over(w) - 1).cast("int").alias("code"))


@dataclass(frozen=True)
class FeatureModel:
    """Fitted scaler statistics and encoder categories."""

    scale: dict[str, tuple[float, float]]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, history: DataFrame) -> "FeatureModel":
        """Fit both transforms in one aggregation pass.

        The scaler's moments and each text feature's set of values are
        partial aggregates, merged across tasks; the sets hold one entry per
        distinct category, a number fixed by the coding of the data, and
        their total size is checked before they become literals.
        """
        aggs = []
        for c in SCALED_FEATURES:
            mean, deviation = _moments(c)
            aggs += [mean.alias(f"m__{c}"), deviation.alias(f"s__{c}")]
        for c in TEXT_FEATURES:
            aggs.append(F.expr(f"collect_set(coalesce({quote_ident(c)}, '{MISSING_TEXT}'))").alias(f"c__{c}"))
        row = history.agg(*aggs).first()
        total = sum(len(row[f"c__{c}"]) for c in TEXT_FEATURES)
        if total > MAX_CATEGORIES:
            raise ValueError(f"encoder has {total} categories; too many to inline")
        scale = {c: (float(row[f"m__{c}"] or 0.0), float(row[f"s__{c}"] or 0.0)) for c in SCALED_FEATURES}
        # Python orders str by code point, as Spark orders strings by UTF-8 bytes.
        return cls(scale, {c: sorted(row[f"c__{c}"]) for c in TEXT_FEATURES})

    def feature_sql(self) -> list[str]:
        """One SQL expression per feature, in feature order, each a double."""
        exprs = []
        for name in FEATURES:
            col = quote_ident(name)
            if name in TEXT_FEATURES:
                whens = " ".join(
                    f"WHEN {sql_string(c)} THEN {i}" for i, c in enumerate(self.categories.get(name, []))
                )
                value = f"coalesce({col}, '{MISSING_TEXT}')"
                exprs.append(f"CAST(CASE {value} {whens} END AS DOUBLE)" if whens else "CAST(NULL AS DOUBLE)")
            elif name in self.scale:
                mean, std = self.scale[name]
                x = f"coalesce(CAST({col} AS DOUBLE), 0.0D)"
                exprs.append(f"({x} - {mean!r}D) / {std!r}D" if std > 0 else "0.0D")
            else:
                exprs.append(f"coalesce(CAST({col} AS DOUBLE), 0.0D)")
        return exprs

    def features_sql(self) -> str:
        return "array(" + ", ".join(self.feature_sql()) + ")"

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        return df.withColumn(output, F.expr(self.features_sql()))


def assemble_features(history: DataFrame, model: FeatureModel | None = None) -> DataFrame:
    """patient_nbr, readmitted and the 41 feature values of each row labelled 0 or 1.

    The fits use every row of ``history`` whatever its label.
    """
    model = model or FeatureModel.fit(history)
    labelled = history.filter(F.col("readmitted").isin(0, 1))
    return model.transform(labelled).select("patient_nbr", "readmitted", "features")


def split_column(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """``train`` or ``test`` from a seeded hash of a history row as it is stored.

    The assignment depends only on the seed and the row, never on other rows, partitioning or
    reruns.  It is not stratified.
    """
    h = F.xxhash64(F.lit(seed), F.col("patient_nbr"), F.col("readmitted"), *[F.col(c) for c in FEATURES])
    bucket = F.pmod(h, F.lit(_SPLIT_BUCKETS))
    return F.when(bucket < int(test_share * _SPLIT_BUCKETS), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(history: DataFrame, model: FeatureModel | None = None, seed: int = SPLIT_SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """The rows of ``assemble_features`` with their part of the split."""
    model = model or FeatureModel.fit(history)
    labelled = history.filter(F.col("readmitted").isin(0, 1)).withColumn("split", split_column(seed, test_share))
    return model.transform(labelled).select("patient_nbr", "readmitted", "features", "split")


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows per split and the feature-vector length; both splits always appear."""
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.lit(len(FEATURES)).alias("features")
    )
