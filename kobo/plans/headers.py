"""Header rules over the header row of every sheet of every export workbook.

``sheet_columns`` holds one row per (workbook, sheet, position) with the header as typed.
These jobs apply the loader's header rule, find headers the loader must refuse, and compare
each sheet with the columns its table expects.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.headers import normalize_header
from kobo.sources.sheets import EXPORT_COLUMNS, SCHEMAS, SHEET_NAMES, Sheets


def expected_columns() -> dict[str, list[str]]:
    """Sheet name -> the column names its table carries (export bookkeeping excluded)."""
    return {
        SHEET_NAMES[table]: [f.name for f in SCHEMAS[table].fields if f.name not in EXPORT_COLUMNS]
        for table in SHEET_NAMES
    }


def normalize_columns_of(sheet_columns: DataFrame) -> DataFrame:
    return sheet_columns.withColumn("column_name", normalize_header("raw_header"))


def header_collisions_of(sheet_columns: DataFrame) -> DataFrame:
    """Per sheet, normalized names that are empty or shared by several positions."""
    grouped = normalize_columns_of(sheet_columns).groupBy(
        "file_name", "sheet_name", "column_name"
    ).agg(F.count_distinct("position").alias("n_columns"))
    return grouped.where((F.col("column_name") == "") | (F.col("n_columns") > 1)).select(
        "file_name", "sheet_name", "column_name", "n_columns",
        F.when(F.col("column_name") == "", "empty").otherwise("duplicate").alias("problem"),
    )


def schema_drift_of(sheet_columns: DataFrame) -> DataFrame:
    """Expected columns missing, unexpected columns present, unknown and missing sheets."""
    expected = expected_columns()
    known_sheets = F.array(*[F.lit(s) for s in expected])
    expected_map = F.create_map(*chain.from_iterable(
        (F.lit(sheet), F.array(*[F.lit(c) for c in cols])) for sheet, cols in expected.items()
    ))
    present = normalize_columns_of(sheet_columns).select(
        "file_name", "sheet_name", "column_name"
    ).distinct()
    sheets = sheet_columns.select("file_name", "sheet_name").distinct()
    is_known = F.array_contains(known_sheets, F.col("sheet_name"))

    wanted = sheets.where(is_known).select(
        "file_name", "sheet_name",
        F.explode(F.element_at(expected_map, F.col("sheet_name"))).alias("column_name"),
    )
    missing = wanted.join(present, ["file_name", "sheet_name", "column_name"], "left_anti") \
        .withColumn("issue", F.lit("missing"))
    unexpected = present.where(is_known).where(
        ~F.array_contains(F.element_at(expected_map, F.col("sheet_name")), F.col("column_name"))
    ).withColumn("issue", F.lit("unexpected"))
    unknown = sheets.where(~is_known).select(
        "file_name", "sheet_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("unknown_sheet").alias("issue"),
    )
    every_sheet = sheet_columns.select("file_name").distinct().select(
        "file_name", F.explode(known_sheets).alias("sheet_name")
    )
    missing_sheets = every_sheet.join(sheets, ["file_name", "sheet_name"], "left_anti").select(
        "file_name", "sheet_name", F.lit(None).cast("string").alias("column_name"),
        F.lit("missing_sheet").alias("issue"),
    )
    return missing.unionByName(unexpected).unionByName(unknown).unionByName(missing_sheets)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw header with the column name the loader gives it."""
    return normalize_columns_of(Sheets(spark, tables_dir).sheet_columns)


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets whose normalized headers are empty or collide, which the loader refuses."""
    return header_collisions_of(Sheets(spark, tables_dir).sheet_columns)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and sheet, expected columns missing and unexpected columns present."""
    return schema_drift_of(Sheets(spark, tables_dir).sheet_columns)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests. RE2 is the regex engine,
# so white space is spelled out as a class.
_NORMALIZED = r"""
regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  lower(regexp_replace(raw_header, '^\s+|\s+$', '', 'g')),
  '\(.*\)', ''), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', '_', 'g'), '_+', '_', 'g')
"""

NORMALIZE_COLUMNS_SQL = f"""
SELECT file_name, sheet_name, position, raw_header, {_NORMALIZED} AS column_name
FROM sheet_columns
"""

HEADER_COLLISIONS_SQL = f"""
WITH n AS ({NORMALIZE_COLUMNS_SQL})
SELECT file_name, sheet_name, column_name, COUNT(DISTINCT position) AS n_columns,
       CASE WHEN column_name = '' THEN 'empty' ELSE 'duplicate' END AS problem
FROM n
GROUP BY file_name, sheet_name, column_name
HAVING column_name = '' OR COUNT(DISTINCT position) > 1
"""


def _expected_values_sql() -> str:
    rows = ", ".join(f"('{sheet}', '{col}')" for sheet, cols in expected_columns().items()
                     for col in cols)
    return f"SELECT * FROM (VALUES {rows}) AS e(sheet_name, column_name)"


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH n AS ({NORMALIZE_COLUMNS_SQL}),
expected AS ({_expected_values_sql()}),
known AS (SELECT DISTINCT sheet_name FROM expected),
present AS (SELECT DISTINCT file_name, sheet_name, column_name FROM n),
sheets AS (SELECT DISTINCT file_name, sheet_name FROM sheet_columns),
files AS (SELECT DISTINCT file_name FROM sheet_columns)
SELECT s.file_name, s.sheet_name, e.column_name, 'missing' AS issue
FROM sheets s JOIN expected e ON s.sheet_name = e.sheet_name
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.file_name = s.file_name
                  AND p.sheet_name = s.sheet_name AND p.column_name = e.column_name)
UNION ALL
SELECT p.file_name, p.sheet_name, p.column_name, 'unexpected'
FROM present p
WHERE p.sheet_name IN (SELECT sheet_name FROM known)
  AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.sheet_name = p.sheet_name
                  AND e.column_name = p.column_name)
UNION ALL
SELECT file_name, sheet_name, NULL, 'unknown_sheet'
FROM sheets WHERE sheet_name NOT IN (SELECT sheet_name FROM known)
UNION ALL
SELECT f.file_name, k.sheet_name, NULL, 'missing_sheet'
FROM files f, known k
WHERE NOT EXISTS (SELECT 1 FROM sheets s WHERE s.file_name = f.file_name
                  AND s.sheet_name = k.sheet_name)
"""
