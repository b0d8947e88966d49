"""Fitted preparation of model inputs: fill-in values, scaling, one-hot
encoding, class weights and vehicle-grouped splits.

Statistics are exact aggregates over the training side; the fitted values
form a report of one row per input (a few dozen rows), which is what a model
carries to scoring.  Splits are per vehicle and derived from a seeded hash of
``subject_id`` so every row of a vehicle lands on the same side, the
assignment never depends on other vehicles, and no shuffle is needed to
compute it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import CATEGORICAL_FEATURES, DEFAULT, NUMERIC_FEATURES, Settings

STATS_COLUMNS = ("feature", "statistic", "num_value", "text_value")


def _most_frequent(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.col(column), F.struct(-F.col("n"), F.col(column))).alias("value"))


def imputation_statistics(train: DataFrame) -> DataFrame:
    """Median of each numeric input, most frequent value of each categorical and binary input."""
    medians = train.agg(*[F.percentile(F.col(c), F.lit(0.5)).alias(c) for c in NUMERIC_FEATURES])
    numeric_rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit("median").alias("statistic"),
                                      F.col(c).cast("double").alias("num_value"),
                                      F.lit(None).cast("string").alias("text_value"))
                             for c in NUMERIC_FEATURES])
    parts = [medians.select(F.inline(numeric_rows))]
    for c in CATEGORICAL_FEATURES:
        parts.append(_most_frequent(train, c).select(F.lit(c).alias("feature"), F.lit("most_frequent").alias("statistic"),
                                                     F.lit(None).cast("double").alias("num_value"),
                                                     F.col("value").alias("text_value")))
    parts.append(_most_frequent(train, "is_own_sale").select(
        F.lit("is_own_sale").alias("feature"), F.lit("most_frequent").alias("statistic"),
        F.col("value").cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fill_values(stats: DataFrame) -> dict[str, object]:
    """The fitted fill-in values as a small dict (one entry per model input)."""
    values = {}
    for row in stats.collect():
        values[row.feature] = row.text_value if row.text_value is not None else row.num_value
    return values


def fill_missing(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    columns = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            columns.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(dict(df.dtypes)[c])).alias(c)
                           if c in CATEGORICAL_FEATURES else
                           F.coalesce(F.col(c).cast("double"), F.lit(float(fills[c]))).alias(c))
        else:
            columns.append(F.col(c))
    return df.select(*columns)


def standardization_statistics(train: DataFrame, fills: dict[str, object]) -> DataFrame:
    """n, mean and population standard deviation of each numeric input after filling."""
    filled = fill_missing(train.select(*NUMERIC_FEATURES), fills)
    wide = filled.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("_n").alias("n"), F.col(f"m_{c}").alias("mean"),
                              F.col(f"s_{c}").alias("std")) for c in NUMERIC_FEATURES])
    return wide.select(F.inline(rows))


def categories(train: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a categorical input, ascending (the encoder's vocabulary)."""
    return [r[0] for r in train.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]


def one_hot(value: Column, vocabulary: list[str]) -> Column:
    """Array with 1 where ``value`` equals the category, 0 elsewhere; unseen values are all zeros."""
    if not vocabulary:
        return F.array().cast("array<int>")
    return F.array(*[F.coalesce((value == F.lit(v)).cast("int"), F.lit(0)) for v in vocabulary])


def categorical_encoding(rows: DataFrame, train: DataFrame, fills: dict[str, object]) -> DataFrame:
    payer = categories(train, "payer_type")
    work = categories(train, "work_type")
    filled = fill_missing(rows.select("subject_id", "visit_id", "payer_type", "work_type"), fills)
    return filled.select("subject_id", "visit_id", one_hot(F.col("payer_type"), payer).alias("payer_onehot"),
                         one_hot(F.col("work_type"), work).alias("work_onehot"))


def balanced_class_weights(dataset: DataFrame, label: str = "churn") -> DataFrame:
    """weight = rows / (2 * rows of the class), per class present."""
    counts = dataset.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    total = dataset.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        F.col(label).cast("int").alias(label), "n_class",
        (F.col("_total") / (2.0 * F.col("n_class"))).alias("weight"))


def subject_hash(cfg: Settings = DEFAULT, salt: str = "") -> Column:
    """A seeded 64-bit hash of the vehicle id; the same id always gets the same value."""
    return F.xxhash64(F.lit(f"{salt}{cfg.seed}"), F.col("subject_id"))


def fold_of(cfg: Settings = DEFAULT) -> Column:
    return F.pmod(subject_hash(cfg, "fold"), F.lit(cfg.n_folds)).cast("int")


def grouped_fold_assignment(dataset: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row per vehicle: its dataset rows and its cross-validation fold."""
    return (dataset.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("subject_id", "n_rows", fold_of(cfg).alias("fold")))


def grouped_holdout_split(dataset: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Mark exactly ceil(share * vehicles) vehicles as test, chosen by seeded hash order.

    The vehicles with the smallest hashes form the test side.  k grows with
    the data, so instead of a top-k merged in one place every vehicle gets its
    position in hash order from a range-partitioned rank, and the first k are
    marked; the marks are joined back to the rows.
    """
    from returnwise.functions.ranking import rank_within
    subjects = dataset.select("subject_id").distinct().select(
        "subject_id", F.lit(0).alias("_all"), subject_hash(cfg, "holdout").alias("h"))
    ranked = rank_within(subjects, "_all", ["h", "subject_id"])
    n_subjects = ranked.count()
    k = math.ceil(round(cfg.test_share * n_subjects, 9))
    test = ranked.where(F.col("pos") < k).select("subject_id", F.lit(True).alias("is_test"))
    return (dataset.select("subject_id", "visit_id").join(test, "subject_id", "left")
            .select("subject_id", "visit_id", F.coalesce("is_test", F.lit(False)).alias("is_test")))


def _preparation_sqls() -> dict[str, str]:
    from returnwise.operators.datasets import CHURN_DATASET_SQL, REGRESSION_DATASET_SQL
    medians = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, 'median' AS statistic, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS num_value, "
        f"CAST(NULL AS VARCHAR) AS text_value FROM reg" for c in NUMERIC_FEATURES)
    modes = " UNION ALL ".join(
        f"SELECT '{c}', 'most_frequent', CAST(NULL AS DOUBLE), "
        f"(SELECT {c} FROM reg WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        for c in CATEGORICAL_FEATURES)
    own = ("SELECT 'is_own_sale', 'most_frequent', (SELECT CAST(is_own_sale AS DOUBLE) FROM reg WHERE is_own_sale "
           "IS NOT NULL GROUP BY is_own_sale ORDER BY count(*) DESC, is_own_sale LIMIT 1), CAST(NULL AS VARCHAR)")
    stats = f"WITH reg AS ({REGRESSION_DATASET_SQL}) {medians} UNION ALL {modes} UNION ALL {own}"
    filled = ", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM reg)) AS {c}"
                       for c in NUMERIC_FEATURES)
    scaling = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count(*) AS n, avg({c}) AS mean, stddev_pop({c}) AS std FROM f"
        for c in NUMERIC_FEATURES)
    def mode(c):
        return f"(SELECT {c} FROM reg WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    encoding = f"""
WITH reg AS ({REGRESSION_DATASET_SQL}), ch AS ({CHURN_DATASET_SQL}),
cats AS (SELECT (SELECT list(DISTINCT payer_type ORDER BY payer_type) FROM reg WHERE payer_type IS NOT NULL) AS pc,
                (SELECT list(DISTINCT work_type ORDER BY work_type) FROM reg WHERE work_type IS NOT NULL) AS wc,
                {mode("payer_type")} AS pm, {mode("work_type")} AS wm),
filled AS (SELECT ch.subject_id, ch.visit_id, coalesce(ch.payer_type, cats.pm) AS p,
                  coalesce(ch.work_type, cats.wm) AS w, cats.pc, cats.wc FROM ch, cats)
SELECT subject_id, visit_id,
       list_transform(pc, lambda c: CASE WHEN p = c THEN 1 ELSE 0 END) AS payer_onehot,
       list_transform(wc, lambda c: CASE WHEN w = c THEN 1 ELSE 0 END) AS work_onehot
FROM filled
"""
    return {
        "imputation_statistics": stats,
        "standardization_statistics": f"WITH reg AS ({REGRESSION_DATASET_SQL}), f AS (SELECT {filled} FROM reg) {scaling}",
        "categorical_encoding": encoding,
        "balanced_class_weights": f"""
WITH ch AS ({CHURN_DATASET_SQL})
SELECT CAST(churn AS INTEGER) AS churn, count(*) AS n_class,
       (SELECT count(*) FROM ch) / (2.0 * count(*)) AS weight
FROM ch GROUP BY churn
""",
    }


_SQL = _preparation_sqls()
# Reference SQL (DuckDB) of the fitted preparation statistics.
IMPUTATION_STATISTICS_SQL = _SQL["imputation_statistics"]
STANDARDIZATION_STATISTICS_SQL = _SQL["standardization_statistics"]
CATEGORICAL_ENCODING_SQL = _SQL["categorical_encoding"]
BALANCED_CLASS_WEIGHTS_SQL = _SQL["balanced_class_weights"]
