"""Data contracts between stages.

Every check is one aggregate over the checked table that returns a small
report (one row per rule); a gate then raises a single :class:`ContractError`
listing every failed rule, so a bad input is stopped before the next stage
with the whole picture instead of the first symptom.  Reports are tiny (a
row per rule, per file at most), so gates read them on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnwise.config import DEFAULT, MODEL_FEATURES, Settings
from returnwise.functions.parsing import DAY_FIRST_DATE_PADDED, middle_number, to_number

MAX_REPORTED = 15


class ContractError(ValueError):
    """A stage input broke its contract; ``violations`` lists every failed rule."""

    def __init__(self, stage: str, violations: list[dict]):
        self.stage = stage
        self.violations = violations
        shown = "; ".join(", ".join(f"{k}={v}" for k, v in row.items()) for row in violations[:MAX_REPORTED])
        more = f" (+{len(violations) - MAX_REPORTED} more)" if len(violations) > MAX_REPORTED else ""
        super().__init__(f"{stage}: {len(violations)} contract violation(s): {shown}{more}")


def enforce(report: DataFrame, stage: str, passed: str = "passed") -> DataFrame:
    """Raise one ContractError with all failed rows of a check report; return the report otherwise."""
    failed = [row.asDict() for row in report.where(~F.col(passed)).collect()]
    if failed:
        raise ContractError(stage, failed)
    return report


def _rule_rows(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def date_shape_check(raw: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Share of entry/close date texts with the day-first shape and impossible months, per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for column in ("opened_on", "closed_on"):
        matches = F.coalesce(F.col(column).rlike(DAY_FIRST_DATE_PADDED), F.lit(False))
        month = middle_number(F.col(column))
        aggs += [F.count_if(matches).alias(f"{column}_match"),
                 F.count_if(matches & ((month < 1) | (month > 12))).alias(f"{column}_bad_month")]
    wide = raw.agg(*aggs)
    rows = []
    for column in ("opened_on", "closed_on"):
        share = F.col(f"{column}_match") / F.nullif(F.col("n_rows"), F.lit(0))
        rows.append(F.struct(F.lit(column).alias("column_name"), F.col("n_rows").alias("n_rows"),
                             F.col(f"{column}_match").alias("n_match"), share.alias("share_match"),
                             F.col(f"{column}_bad_month").alias("n_bad_month"),
                             F.coalesce((share >= F.lit(cfg.date_shape_min_share))
                                        & (F.col(f"{column}_bad_month") == 0), F.lit(False)).alias("passed")))
    return wide.select(_rule_rows(rows))


def visits_contract_check(visits: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Required keys present, one row per work order, enough visits."""
    repeated = (visits.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("visit_unique")))
    nulls = visits.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(rule) for rule, c in
          (("subject_not_null", "subject_id"), ("visit_not_null", "visit_id"), ("opened_not_null", "opened_on"),
           ("closed_not_null", "closed_on"), ("onboarding_not_null", "is_onboarding"))])
    wide = nulls.crossJoin(repeated).select(
        "*", F.when(F.col("_rows") >= F.lit(cfg.min_visits), F.lit(0)).otherwise(F.col("_rows")).alias("min_rows"))
    rules = ("subject_not_null", "visit_not_null", "opened_not_null", "closed_not_null", "onboarding_not_null",
             "visit_unique", "min_rows")
    rows = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_bad"), (F.col(r) == 0).alias("passed"))
            for r in rules]
    return wide.select(_rule_rows(rows))


def _dataset_rules(df: DataFrame, name: str, target: str, cfg: Settings) -> DataFrame:
    value = F.col(target)
    if name == "regression":
        bad_target = value.isNull() | (value < 0) | (value > 3650)
    else:
        bad_target = value.isNull() | ~value.isin(0, 1)
    aggs = [F.count_if(F.col("subject_id").isNull()).alias("subject_not_null"),
            F.count_if(F.col("is_own_sale").isNull() | ~F.col("is_own_sale").isin(0, 1)).alias("own_sale_binary"),
            F.count_if(bad_target).alias("target_range"),
            F.count(F.lit(1)).alias("min_rows")]
    if name == "churn":
        aggs.append(F.avg(value).alias("churn_rate"))
    wide = df.agg(*aggs)
    low, high = cfg.churn_rate_range
    rows = [F.struct(F.lit(name).alias("dataset"), F.lit(r).alias("rule"), F.col(r).cast("double").alias("value"),
                     (F.col(r) == 0).alias("passed"))
            for r in ("subject_not_null", "own_sale_binary", "target_range")]
    rows.append(F.struct(F.lit(name).alias("dataset"), F.lit("min_rows").alias("rule"),
                         F.col("min_rows").cast("double").alias("value"),
                         (F.col("min_rows") >= F.lit(cfg.min_dataset_rows)).alias("passed")))
    if name == "churn":
        rows.append(F.struct(F.lit(name).alias("dataset"), F.lit("churn_rate").alias("rule"),
                             F.col("churn_rate").cast("double").alias("value"),
                             F.coalesce(F.col("churn_rate").between(low, high), F.lit(False)).alias("passed")))
    return wide.select(_rule_rows(rows))


def dataset_contract_check(regression: DataFrame, churn: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Keys present, flags binary, targets in range, enough rows, plausible churn rate."""
    return _dataset_rules(regression, "regression", "days_to_return", cfg).unionByName(
        _dataset_rules(churn, "churn", "churn", cfg))


def catalog_contract_check(catalog: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Every model feature present as a column, and enough vehicles."""
    missing = sorted(set(MODEL_FEATURES) - set(catalog.columns))
    missing_col = F.array(*[F.lit(m) for m in missing]) if missing else F.array().cast("array<string>")
    return catalog.agg(F.count(F.lit(1)).alias("n_subjects")).select(
        "n_subjects", missing_col.alias("missing_features"),
        (F.lit(not missing) & (F.col("n_subjects") >= F.lit(cfg.min_catalog_subjects))).alias("passed"))


def _same(a: Column, b: Column, is_double: bool) -> Column:
    if not is_double:
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def parity_differences(published: DataFrame, recomputed: DataFrame, key: str = "subject_id") -> DataFrame:
    """Rows (key, column_name, published, recomputed) where two versions of a table disagree.

    Doubles agree within 1e-9 relative, two NULLs agree; a key on one side
    only gives a 'presence' row.  A full outer join on the key, then one
    comparison per column: the work is spread by key, nothing is collected.
    """
    columns = [c for c in published.columns if c != key]
    types = dict(published.dtypes)
    left = published.select(F.col(key), F.lit(True).alias("_in_left"), *[F.col(c).alias(f"l_{c}") for c in columns])
    right = recomputed.select(F.col(key), F.lit(True).alias("_in_right"),
                              *[F.col(c).alias(f"r_{c}") for c in columns])
    joined = left.join(right, key, "full_outer")
    both = F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull()
    diffs = [F.when(~both, F.struct(F.lit("presence").alias("column_name"),
                                    F.col("_in_left").isNotNull().cast("string").alias("catalog_value"),
                                    F.col("_in_right").isNotNull().cast("string").alias("recomputed_value")))]
    for c in columns:
        same = _same(F.col(f"l_{c}"), F.col(f"r_{c}"), types[c] in ("double", "float"))
        diffs.append(F.when(both & ~same, F.struct(F.lit(c).alias("column_name"),
                                                   F.col(f"l_{c}").cast("string").alias("catalog_value"),
                                                   F.col(f"r_{c}").cast("string").alias("recomputed_value"))))
    exploded = joined.select(key, F.explode(F.filter(F.array(*diffs), lambda d: d.isNotNull())).alias("d"))
    return exploded.select(key, "d.column_name", "d.catalog_value", "d.recomputed_value")


# Rules of a raw ERP file and the engine column each checks.
REQUIRED_RAW_COLUMNS = ("visit_id", "line_no", "description", "subject_id", "brand", "model_line", "model_year",
                        "payer_type", "work_type", "meter", "opened_on", "closed_on", "status")


def raw_value_violations(lines: DataFrame, group: tuple[str, ...], cfg: Settings = DEFAULT,
                         count_rule: bool = True) -> DataFrame:
    """Value rules of raw lines per group: (group..., rule, column, n_bad, example) for each violated rule.

    One aggregate per group computes every rule; the result has a row per
    violated (group, rule, column) only.
    """
    max_year = cfg.today().year + 1
    year = to_number(F.col("model_year"))
    meter = to_number(F.col("meter"))
    year_bad = F.col("model_year").isNotNull() & (year.isNull() | (year < cfg.min_year) | (year > max_year))
    meter_bad = F.col("meter").isNotNull() & (meter.isNull() | (meter < 0))
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(year_bad).alias("year_n"), F.min(F.when(year_bad, F.col("model_year"))).alias("year_ex"),
            F.count_if(meter_bad).alias("meter_n"), F.min(F.when(meter_bad, F.col("meter"))).alias("meter_ex")]
    for c in ("opened_on", "closed_on"):
        matches = F.coalesce(F.col(c).rlike(DAY_FIRST_DATE_PADDED), F.lit(False))
        month = middle_number(F.col(c))
        bad_month = matches & ((month < 1) | (month > 12))
        aggs += [F.count_if(~matches).alias(f"{c}_shape_n"), F.min(F.when(~matches, F.col(c))).alias(f"{c}_shape_ex"),
                 F.count_if(bad_month).alias(f"{c}_month_n"), F.min(F.when(bad_month, F.col(c))).alias(f"{c}_month_ex")]
    wide = lines.groupBy(*group).agg(*aggs)

    def row(rule: str, column: str | None, n_bad: Column, example: Column, violated: Column) -> Column:
        return F.when(violated, F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column"),
                                         n_bad.cast("bigint").alias("n_bad"), example.cast("string").alias("example")))

    rows = [row("year_range", "model_year", F.col("year_n"), F.col("year_ex"), F.col("year_n") > 0),
            row("meter_negative", "meter", F.col("meter_n"), F.col("meter_ex"), F.col("meter_n") > 0)]
    for c in ("opened_on", "closed_on"):
        share = F.try_divide(F.col("_rows") - F.col(f"{c}_shape_n"), F.col("_rows"))
        rows.append(row("date_shape", c, F.col(f"{c}_shape_n"), F.col(f"{c}_shape_ex"),
                        share < F.lit(cfg.date_shape_min_share)))
        rows.append(row("month_range", c, F.col(f"{c}_month_n"), F.col(f"{c}_month_ex"), F.col(f"{c}_month_n") > 0))
    if count_rule:
        rows.append(row("min_rows", None, F.col("_rows"), F.lit(None), F.col("_rows") < F.lit(cfg.min_raw_rows)))
    exploded = wide.select(*group, F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("v"))
    return exploded.select(*group, "v.rule", "v.column", "v.n_bad", "v.example")


def raw_lines_gate(raw: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The raw-file rules applied to a whole line table (missing columns from its schema)."""
    missing = [c for c in REQUIRED_RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ContractError("raw_lines", [{"rule": "missing_column", "column": c} for c in missing])
    violations = raw_value_violations(raw, (), cfg)
    failed = [row.asDict() for row in violations.collect()]
    if failed:
        raise ContractError("raw_lines", failed)
    return raw


def raw_contract_check(exports: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Every violation of every delivered export file: (export_id, rule, column, n_bad, example).

    ``column`` is the file's header name; missing headers and too-short files
    come from the per-file frame, value rules from the parsed records.
    """
    from returnwise.sources.exports import parse_files
    return file_violations(parse_files(exports), cfg)


def file_violations(files: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """:func:`raw_contract_check` of files that are parsed already."""
    from returnwise.sources.exports import COLUMN_TO_HEADER, parse_records, to_raw_lines
    required = F.array(*[F.lit(COLUMN_TO_HEADER[c]) for c in REQUIRED_RAW_COLUMNS])
    missing = files.select("export_id", F.explode(F.filter(required, lambda h: ~F.array_contains(F.col("header"), h)))
                           .alias("column")).select(
        "export_id", F.lit("missing_column").alias("rule"), "column", F.lit(1).cast("bigint").alias("n_bad"),
        F.col("column").alias("example"))
    short = files.where(F.size("records") < F.lit(cfg.min_raw_rows)).select(
        "export_id", F.lit("min_rows").alias("rule"), F.lit(None).cast("string").alias("column"),
        F.size("records").cast("bigint").alias("n_bad"), F.lit(None).cast("string").alias("example"))
    values = raw_value_violations(to_raw_lines(parse_records(files)), ("export_id",), cfg, count_rule=False)
    header_of = F.lit(None).cast("string")
    for column, header in COLUMN_TO_HEADER.items():
        header_of = F.when(F.col("column") == F.lit(column), F.lit(header)).otherwise(header_of)
    values = values.select("export_id", "rule", header_of.alias("column"), "n_bad", "example")
    return missing.unionByName(short).unionByName(values)


def raise_for_files(violations: DataFrame) -> None:
    """Raise one ContractError per failing file, all together as a group, each with its file's violations."""
    rule = F.struct("rule", "column", "n_bad", "example")
    files = violations.groupBy("export_id").agg(F.sort_array(F.collect_list(rule)).alias("rules")).orderBy("export_id")
    errors = [ContractError(f"export {f.export_id}", [r.asDict() for r in f.rules]) for f in files.toLocalIterator()]
    if errors:
        raise ExceptionGroup("export files break their contract", errors)


def _contract_sqls() -> dict[str, str]:
    from returnwise.operators.consolidation import CONSOLIDATED_VISITS_SQL
    from returnwise.operators.datasets import CHURN_DATASET_SQL, REGRESSION_DATASET_SQL
    shape = "regexp_full_match(coalesce({c}, ''), '\\s*[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\\s*')"
    month = "TRY_CAST(regexp_extract({c}, '^\\s*[0-9]{{1,2}}/([0-9]{{1,2}})/', 1) AS INTEGER)"
    date_parts = []
    for c in ("opened_on", "closed_on"):
        m = shape.format(c=c)
        mo = month.format(c=c)
        date_parts.append(f"""
SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {m}) AS n_match,
       count(*) FILTER (WHERE {m}) / nullif(count(*), 0) AS share_match,
       count(*) FILTER (WHERE {m} AND ({mo} < 1 OR {mo} > 12)) AS n_bad_month,
       coalesce(count(*) FILTER (WHERE {m}) / nullif(count(*), 0) >= 0.9
                AND count(*) FILTER (WHERE {m} AND ({mo} < 1 OR {mo} > 12)) = 0, false) AS passed
FROM work_lines""")

    def dataset(name: str, sql: str, target: str, bad_target: str) -> str:
        body = sql.strip()
        rows = f"""
SELECT '{name}' AS dataset, 'subject_not_null' AS rule, CAST(count(*) FILTER (WHERE subject_id IS NULL) AS DOUBLE) AS value,
       count(*) FILTER (WHERE subject_id IS NULL) = 0 AS passed FROM ds
UNION ALL
SELECT '{name}', 'own_sale_binary', CAST(count(*) FILTER (WHERE is_own_sale IS NULL OR is_own_sale NOT IN (0, 1)) AS DOUBLE),
       count(*) FILTER (WHERE is_own_sale IS NULL OR is_own_sale NOT IN (0, 1)) = 0 FROM ds
UNION ALL
SELECT '{name}', 'target_range', CAST(count(*) FILTER (WHERE {bad_target}) AS DOUBLE),
       count(*) FILTER (WHERE {bad_target}) = 0 FROM ds
UNION ALL
SELECT '{name}', 'min_rows', CAST(count(*) AS DOUBLE), count(*) >= 30 FROM ds"""
        if name == "churn":
            rows += f"""
UNION ALL
SELECT '{name}', 'churn_rate', avg({target}), coalesce(avg({target}) BETWEEN 0.05 AND 0.6, false) FROM ds"""
        return body, rows

    reg_body, reg_rows = dataset("regression", REGRESSION_DATASET_SQL, "days_to_return",
                                 "days_to_return IS NULL OR days_to_return < 0 OR days_to_return > 3650")
    churn_body, churn_rows = dataset("churn", CHURN_DATASET_SQL, "churn", "churn IS NULL OR churn NOT IN (0, 1)")
    return {
        "date_shape_check": "\nUNION ALL\n".join(date_parts),
        "visits_contract_check": f"""
WITH v AS ({CONSOLIDATED_VISITS_SQL}),
rep AS (SELECT visit_id, count(*) AS n FROM v WHERE visit_id IS NOT NULL GROUP BY visit_id),
r AS (
  SELECT 'subject_not_null' AS rule, count(*) FILTER (WHERE subject_id IS NULL) AS n_bad FROM v
  UNION ALL SELECT 'visit_not_null', count(*) FILTER (WHERE visit_id IS NULL) FROM v
  UNION ALL SELECT 'opened_not_null', count(*) FILTER (WHERE opened_on IS NULL) FROM v
  UNION ALL SELECT 'closed_not_null', count(*) FILTER (WHERE closed_on IS NULL) FROM v
  UNION ALL SELECT 'onboarding_not_null', count(*) FILTER (WHERE is_onboarding IS NULL) FROM v
  UNION ALL SELECT 'visit_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM rep
  UNION ALL SELECT 'min_rows', CASE WHEN count(*) >= 12 THEN 0 ELSE count(*) END FROM v
)
SELECT rule, CAST(n_bad AS BIGINT) AS n_bad, n_bad = 0 AS passed FROM r
""",
        "dataset_contract_check": f"""
WITH reg AS (SELECT * FROM ({reg_body})), ch AS (SELECT * FROM ({churn_body}))
SELECT * FROM ({reg_rows.replace("FROM ds", "FROM reg")})
UNION ALL
SELECT * FROM ({churn_rows.replace("FROM ds", "FROM ch")})
""",
    }


_SQL = _contract_sqls()
# Reference SQL (DuckDB) of the contract reports.
DATE_SHAPE_CHECK_SQL = _SQL["date_shape_check"]
VISITS_CONTRACT_CHECK_SQL = _SQL["visits_contract_check"]
DATASET_CONTRACT_CHECK_SQL = _SQL["dataset_contract_check"]
