"""Parsing of ERP export files delivered as binary blobs.

Each row of ``erp_exports`` holds one whole delimited text file.  Files are
decoded (UTF-8 when the bytes are valid UTF-8, else Latin-1), split into
lines, and every line is parsed by Spark's own CSV reader (``from_csv``) with
the file's separator, so quoting and doubled quotes follow the CSV rules.
The work is per file and per line; no file is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names of the ERP export and the engine column each one fills.
HEADER_TO_COLUMN = {
    "OT": "visit_id",
    "Núm. Trabajo": "line_no",
    "Descripción Trabajo": "description",
    "VIN": "subject_id",
    "Marca": "brand",
    "Gama": "model_line",
    "Año": "model_year",
    "Tipo Cargo": "payer_type",
    "Tipo de Trabajo": "work_type",
    "Cód. Cliente Cargo": "payer_code",
    "Kms.": "meter",
    "F. Entrada": "opened_on",
    "F. Cierre": "closed_on",
    "Estado": "status",
}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}
LINE_COLUMNS = tuple(HEADER_TO_COLUMN.values())

# Candidate separators, in tie-break order.
SEPARATORS = (",", ";", "\t", "|")


def decode(content: Column) -> Column:
    """Bytes to text: UTF-8 when valid (a leading byte-order mark dropped), else Latin-1."""
    as_utf8 = content.cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^﻿", "")


def pick_separator(header: Column) -> Column:
    """The candidate separator occurring most in the header line (ties in candidate order)."""
    counts = [F.length(header) - F.length(F.replace(header, F.lit(sep), F.lit(""))) for sep in SEPARATORS]
    best = F.lit(SEPARATORS[-1])
    best_count = counts[-1]
    for sep, count in reversed(list(zip(SEPARATORS[:-1], counts[:-1]))):
        best = F.when(count >= best_count, F.lit(sep)).otherwise(best)
        best_count = F.greatest(count, best_count)
    return best


def _parse_line(line: Column, sep: Column, width: int) -> Column:
    """CSV fields of one line as an array of ``width`` strings (empty field = NULL).

    Only the branch of the line's separator is evaluated, so each line is
    parsed exactly once.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = None
    for candidate in SEPARATORS:
        options = {"sep": candidate, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
        fields = F.from_csv(line, schema, options)
        fields = F.array(*[fields[f"f{i}"] for i in range(width)])
        parsed = F.when(sep == F.lit(candidate), fields) if parsed is None else \
            parsed.when(sep == F.lit(candidate), fields)
    return parsed


def parse_files(exports: DataFrame) -> DataFrame:
    """One row per file: export_id, separator, header (trimmed names) and its non-empty record lines.

    Blank header cells stay in the header as empty names, so every name keeps the place of its column.  The widest
    header decides how many fields are parsed.
    """
    lines = (exports
             .select("export_id", F.split(decode(F.col("content")), r"\r?\n", -1).alias("lines"))
             .select("export_id", F.col("lines")[0].alias("header_line"),
                     F.filter(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1))),
                              lambda x: x != F.lit("")).alias("records")))
    with_sep = lines.select("export_id", "records", "header_line", pick_separator(F.col("header_line")).alias("sep"))
    separators = F.length("header_line") - F.length(F.replace("header_line", F.col("sep"), F.lit("")))
    width = (with_sep.agg(F.max(separators)).first()[0] or 0) + 1
    header = _parse_line(F.col("header_line"), F.col("sep"), width)
    return with_sep.select("export_id", "records", "sep",
                           F.transform(header, lambda h: F.coalesce(F.trim(h), F.lit(""))).alias("header"))


def parse_exports(exports: DataFrame) -> DataFrame:
    """One row per data record: export_id, row_no, header (trimmed names) and fields."""
    return parse_records(parse_files(exports))


def parse_records(files: DataFrame) -> DataFrame:
    width = files.agg(F.max(F.size("header"))).first()[0] or 1
    exploded = files.select("export_id", "sep", "header", F.posexplode("records").alias("pos", "line"))
    parsed = exploded.select("export_id", (F.col("pos") + 1).alias("row_no"), "header",
                             _parse_line(F.col("line"), F.col("sep"), width).alias("fields"))
    return parsed


def to_raw_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map parsed fields to the engine's all-text line columns by header name."""
    columns = []
    for header, column in HEADER_TO_COLUMN.items():
        position = F.array_position(F.col("header"), F.lit(header))
        columns.append(F.when(position > 0, F.element_at(F.col("fields"), position.cast("int"))).alias(column))
    return parsed.select("export_id", F.col("row_no").cast("int").alias("row_no"), *columns, *keep)


def export_ingest(exports: DataFrame) -> DataFrame:
    """Every delivered export file as raw work lines tagged by export_id and record number."""
    return to_raw_lines(parse_exports(exports))


#: Headers of the paying party's code in order of preference, and the code of lines from files without any.
PAYER_HEADERS = ("Cód. Cliente Cargo", "Cod. Cliente Cargo", "Cliente Cargo", "Cliente")
UNKNOWN_PAYER = "Desconocido"


def payer_header(header: Column) -> Column:
    """The header that names the paying party: a known one, else the leftmost that speaks of a client, else null."""
    known = [F.when(F.array_contains(header, name), name) for name in PAYER_HEADERS]
    return F.coalesce(*known, F.get(F.filter(header, lambda h: F.lower(h).contains("cliente")), F.lit(0)))


def with_payer(parsed: DataFrame) -> DataFrame:
    """Raw lines whose payer code comes from :func:`payer_header`."""
    place = F.array_position("header", payer_header(F.col("header"))).cast("int")
    code = F.when(place > 0, F.element_at("fields", F.when(place > 0, place).otherwise(1))).when(place.isNull(), UNKNOWN_PAYER)
    lines = to_raw_lines(parsed.withColumn("_payer", code), keep=("_payer",))
    return lines.withColumn("payer_code", F.col("_payer")).drop("_payer")
