"""Contract reports against reference SQL; file ingest and file rules against a plain-Python parse."""

import csv
import io
import re

import pytest
from pyspark.sql import functions as F

from returnwise.functions import parsing
from returnwise.operators import contracts
from returnwise.plans import contracts as jobs
from returnwise.plans import stages
from returnwise.sources import exports
from returnwise.sources.exports import HEADER_TO_COLUMN
from tests.oracle import assert_same, duck_frame

CASES = [
    ("date_shape_check", contracts.DATE_SHAPE_CHECK_SQL, ["column_name"]),
    ("visits_contract_check", contracts.VISITS_CONTRACT_CHECK_SQL, ["rule"]),
    ("dataset_contract_check", contracts.DATASET_CONTRACT_CHECK_SQL, ["dataset", "rule"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck_frame(data_dir, sql), key)


def test_catalog_contract(spark, odd_dir):
    row = jobs.catalog_contract_check(spark, odd_dir).collect()[0]
    assert row.passed and row.missing_features == []
    # A deliberately incomplete catalog, made for this test.
    broken = stages.catalog(spark, odd_dir).drop("gap_max", "rate")
    row = contracts.catalog_contract_check(broken).collect()[0]
    assert not row.passed and row.missing_features == ["gap_max", "rate"]


def test_catalog_parity(spark, odd_dir):
    assert jobs.catalog_parity_check(spark, odd_dir).count() == 0
    catalog = stages.catalog(spark, odd_dir)
    changed = catalog.withColumn("gap_max", F.when(F.col("visit_total") > 3, F.col("gap_max") + 1)
                                 .otherwise(F.col("gap_max")))
    diffs = contracts.parity_differences(catalog, changed.where("visit_total > 1"))
    kinds = {r.column_name for r in diffs.collect()}
    assert kinds == {"gap_max", "presence"}


def test_gates_raise_with_every_failed_rule(spark, odd_dir):
    # Deliberately broken copies of the real tables, made for this test:
    # 50 repeated visits, then a churn label forced to 0.
    visits = stages.visits(spark, odd_dir)
    doubled = visits.unionByName(visits.limit(50))
    with pytest.raises(contracts.ContractError) as err:
        contracts.enforce(contracts.visits_contract_check(doubled), "visits")
    assert [v["rule"] for v in err.value.violations] == ["visit_unique"]
    churn = stages.churn(spark, odd_dir).withColumn("churn", F.lit(0))
    report = contracts.dataset_contract_check(stages.regression(spark, odd_dir), churn)
    with pytest.raises(contracts.ContractError) as err:
        contracts.enforce(report, "datasets")
    assert {v["rule"] for v in err.value.violations} == {"churn_rate"}


def _python_parse(content: bytes):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    text = text.lstrip("\ufeff")
    lines = re.split(r"\r?\n", text)
    header_line = lines[0]
    sep = max([",", ";", "\t", "|"], key=lambda s: (header_line.count(s), -[",", ";", "\t", "|"].index(s)))
    header = [h.strip() for h in next(csv.reader([header_line], delimiter=sep))]
    records = [line for line in lines[1:] if line != ""]
    rows = []
    for row_no, line in enumerate(records, start=1):
        fields = next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))
        values = {}
        for name, column in HEADER_TO_COLUMN.items():
            value = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
            values[column] = value if value != "" else None
        rows.append((row_no, values))
    return header, rows


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_export_ingest_matches_python_parse(spark, folder):
    from tests.conftest import DATA_ROOT
    data_dir = f"{DATA_ROOT}/{folder}"
    got = {(r.export_id, r.row_no): r.asDict() for r in jobs.export_ingest(spark, data_dir).collect()}
    files = duck_frame(data_dir, "SELECT export_id, content FROM erp_exports")
    expected = {}
    for export_id, content in files.itertuples(index=False):
        _, rows = _python_parse(bytes(content))
        for row_no, values in rows:
            expected[(export_id, row_no)] = values
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for column, value in values.items():
            assert got[key][column] == value, (key, column)


def test_raw_contract_check_matches_python_rules(spark):
    from tests.conftest import DATA_ROOT
    data_dir = f"{DATA_ROOT}/sf0.1"
    got = {(r.export_id, r.rule, r.column): r.n_bad for r in jobs.raw_contract_check(spark, data_dir).collect()}
    files = duck_frame(data_dir, "SELECT export_id, content FROM erp_exports")
    shape = re.compile(r"^\s*[0-9]{1,2}/([0-9]{1,2})/[0-9]{4}\s*$")
    required = [h for h in HEADER_TO_COLUMN if h != "Cód. Cliente Cargo"]
    expected = {}

    def number(text):
        try:
            value = float(text)
        except ValueError:
            return None
        return value if value == value and abs(value) != float("inf") else None

    for export_id, content in files.itertuples(index=False):
        header, rows = _python_parse(bytes(content))
        for name in required:
            if name not in header:
                expected[(export_id, "missing_column", name)] = 1
        if len(rows) < 20:
            expected[(export_id, "min_rows", None)] = len(rows)
        values = [v for _, v in rows]
        bad_year = [v["model_year"] for v in values if v["model_year"] is not None
                    and (number(v["model_year"]) is None or not 1950 <= number(v["model_year"]) <= 2027)]
        if bad_year:
            expected[(export_id, "year_range", "Año")] = len(bad_year)
        bad_meter = [v["meter"] for v in values if v["meter"] is not None
                     and (number(v["meter"]) is None or number(v["meter"]) < 0)]
        if bad_meter:
            expected[(export_id, "meter_negative", "Kms.")] = len(bad_meter)
        for column, name in (("opened_on", "F. Entrada"), ("closed_on", "F. Cierre")):
            matches = [shape.match(v[column]) for v in values if v[column] is not None]
            matches = [m for m in matches if m]
            if values and len(matches) / len(values) < 0.9:
                expected[(export_id, "date_shape", name)] = len(values) - len(matches)
            months = [int(m.group(1)) for m in matches if not 1 <= int(m.group(1)) <= 12]
            if months:
                expected[(export_id, "month_range", name)] = len(months)
    assert got == expected


def test_catalog_refresh_publishes_the_catalog(spark, small_dir, odd_dir, scratch):
    from returnwise.plans import refresh
    row = refresh.refresh_catalog(spark, stages.raw_lines(spark, small_dir), stages.plans_table(spark, small_dir),
                                  scratch).collect()[0]
    published = refresh.current_version(spark, scratch, "catalog")
    assert published.count() == row.n_subjects
    assert published.where("eligible").count() == row.n_eligible
    assert contracts.parity_differences(published, stages.catalog(spark, small_dir)).count() == 0
    before = refresh.current_version(spark, scratch, "catalog").inputFiles()
    with pytest.raises(contracts.ContractError):
        refresh.refresh_catalog(spark, stages.raw_lines(spark, odd_dir), stages.plans_table(spark, odd_dir), scratch)
    assert refresh.current_version(spark, scratch, "catalog").inputFiles() == before


def test_wide_files_and_blank_header_cells_keep_their_columns(spark):
    # Made-up export files.
    wide = ";".join(["OT", "", "Marca", *[f"Extra {i}" for i in range(32)], "VIN"]) + "\n" + ";".join(["7", "x", "KIA", *["e"] * 32, "V1"])
    narrow = "OT,VIN\n8,V2"
    files = spark.createDataFrame([(1, wide.encode()), (2, narrow.encode())], "export_id long, content binary")
    rows = exports.export_ingest(files).orderBy("export_id").collect()
    assert [(r.visit_id, r.subject_id, r.brand) for r in rows] == [("7", "V1", "KIA"), ("8", "V2", None)]


def test_numbers_are_decimal_numbers_only(spark):
    said = ["1997d", "12F", " 12.5 ", "1e3", ".5", "NaN", "Infinity", "", None, "0x1p3", "1e999"]
    rows = spark.createDataFrame(list(enumerate(said)), "i int, t string").select("i", parsing.to_number(F.col("t")).alias("n"))
    assert [r.n for r in rows.orderBy("i").collect()] == [None, None, 12.5, 1000, 0.5, None, None, None, None, None, None]


def test_every_failing_file_has_its_own_error(spark):
    rows = [(1, "min_rows", None, 3, None), (2, "missing_column", "VIN", 1, "VIN"), (2, "min_rows", None, 1, None)]
    found = spark.createDataFrame(rows, "export_id long, rule string, column string, n_bad long, example string")
    with pytest.raises(ExceptionGroup) as raised:
        contracts.raise_for_files(found)
    assert [len(e.violations) for e in raised.value.exceptions] == [1, 2]


def test_an_empty_table_fails_its_gate(spark, odd_dir):
    with pytest.raises(contracts.ContractError) as error:
        contracts.raw_lines_gate(stages.raw_lines(spark, odd_dir).limit(0))
    assert [v["rule"] for v in error.value.violations] == ["min_rows"]
