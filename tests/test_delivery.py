"""Exports are taken in whole and once, or not at all."""

import datetime as dt

import pytest

from returnwise.plans.delivery import deliver_exports, delivered, gated_export_delivery
from returnwise.sources.exports import HEADER_TO_COLUMN
from returnwise.sources.tables import ERP_EXPORTS, SCHEMAS, read_table

HEADERS = [h for h in HEADER_TO_COLUMN if h != "Cód. Cliente Cargo"]


def made_up_file(headers: list[str], rows: int = 25, **changed: str) -> bytes:
    """A file of equal work lines, made up for the test."""
    values = {"Año": "2018", "Kms.": "1000", "F. Entrada": "3/04/2024", "F. Cierre": "5/04/2024"} | changed
    lines = [";".join(headers)] + [";".join(values.get(h, h.lower()) for h in headers) for _ in range(rows)]
    return "\n".join(lines).encode()


@pytest.fixture()
def exports(spark):
    files = [made_up_file(HEADERS + ["N.º CLIENTE", "Cliente Cargo"]), made_up_file(HEADERS, rows=3, Año="soon"),
             made_up_file(HEADERS[1:] + ["Sucursal cliente"])]
    when = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(i, f"{i}.csv", when, content) for i, content in enumerate(files)], SCHEMAS[ERP_EXPORTS])


def test_good_files_are_appended_once_and_bad_ones_kept_apart(spark, exports, scratch):
    # What an attempt that stopped before its record left behind doesn't count.
    exports.selectExpr("export_id", "1 AS row_no").write.parquet(f"{scratch}/lines/attempt=stopped")
    with pytest.raises(ExceptionGroup) as raised:
        deliver_exports(spark, exports, scratch, strict=True)
    assert [e.stage for e in raised.value.exceptions] == ["export 1", "export 2"]
    for _ in range(2):
        report = {r.export_id: r for r in deliver_exports(spark, exports, scratch).collect()}
        assert {i: (r.status, r.n_records, r.n_appended, r.payer_column) for i, r in report.items()} == {
            0: ("accepted", 25, 25, "Cliente Cargo"), 1: ("quarantined", 3, 0, None), 2: ("quarantined", 25, 0, "Sucursal cliente")}
        assert [(v.rule, v.column) for v in report[1].violations] == [("min_rows", None), ("year_range", "Año")]
        lines = delivered(spark, scratch, "lines").collect()
        assert len(lines) == 25 and {(r.export_id, r.payer_code) for r in lines} == {(0, "cliente cargo")}
        kept = {r.export_id: r for r in delivered(spark, scratch, "quarantine").collect()}
        assert set(kept) == {1, 2} and "missing_column OT" in kept[2].error and kept[2].content == exports.filter("export_id = 2").first().content


def test_later_files_join_earlier_ones(spark, exports, scratch):
    assert deliver_exports(spark, exports.limit(0), scratch).count() == 0
    for n in (1, 3):
        deliver_exports(spark, exports.filter(f"export_id < {n}"), scratch)
        assert delivered(spark, scratch, "report").count() == n
    assert delivered(spark, scratch, "lines").count() == 25


def test_files_without_any_payer_header_get_a_constant(spark, scratch):
    exports = spark.createDataFrame([(9, "9.csv", None, made_up_file(HEADERS))], SCHEMAS[ERP_EXPORTS])
    deliver_exports(spark, exports, scratch)
    assert {r.payer_code for r in delivered(spark, scratch, "lines").collect()} == {"Desconocido"}


def test_every_delivered_file_is_reported(spark, odd_dir):
    n = read_table(spark, odd_dir, ERP_EXPORTS).select("export_id").distinct().count()
    for _ in range(2):
        rows = gated_export_delivery(spark, odd_dir).collect()
        assert len(rows) == len({r.export_id for r in rows}) == n
        assert all((r.status == "accepted") == (not r.violations) == (r.n_appended == r.n_records) for r in rows if r.n_records)
