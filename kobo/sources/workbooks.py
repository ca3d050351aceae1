"""Export workbooks (.xlsx) read on the cluster into the six typed sheets.

Files are listed and read with the binaryFile source; each workbook is decoded inside a task
(zip plus streaming XML parsing), so parallelism is one task per group of files and no
workbook passes through the driver. Decoding yields one row per sheet row: the workbook
path, the sheet name, the row number (the header is row 1) and a map from normalized header
to the cell's text. That decoded table is checkpointed once, and each sheet is projected from
it with its declared types.

Cells are read as the spreadsheet stores them: shared and inline strings, numbers, booleans
and cached formula results; blank cells and the usual missing-value tokens become NULL.
Dates stored as serial day numbers are converted with the workbook's epoch (1900 or 1904);
dates stored as text are parsed. A sheet whose normalized headers are empty or repeated, or
that has values under no header, is refused: its rows are not loaded and it is listed by
``refused_sheets``, as are sheets of other names and damaged files. Values that don't fit
their column's type are NULL in the typed tables and listed by ``unfit_values``.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.functions.headers import normalize_header_text
from kobo.functions.values import FALSE_WORDS, TRUE_WORDS
from kobo.session import checkpoint_root, ship_package
from kobo.sources.sheets import EXPORT_COLUMNS, SCHEMAS, SHEET_NAMES

# Cell texts read as missing values: the tokens spreadsheet exports commonly use for an
# empty cell.
MISSING_TOKENS = frozenset({
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
})

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

#: The last day number that spreadsheets know.
LAST_DAY = 2_958_465
#: Decoded rows that a task hands on together.
ROWS_AT_A_TIME = 10_000

DECODED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("date1904", T.BooleanType()),
    T.StructField("refused", T.StringType()),
])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    strings = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, node in ET.iterparse(fh):
            if node.tag == f"{_MAIN}si":
                strings.append(_text(node))
                node.clear()
    return strings


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """[(sheet name, part path)] in workbook order, and whether dates use the 1904 epoch."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out, date1904


def _cell_value(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        value = _text(node) if node is not None else None
    else:
        v = cell.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            value = strings[int(v.text)]
        elif kind == "b":
            value = "true" if v.text.strip() == "1" else "false"
        elif kind == "e":
            return None
        else:
            value = v.text
    return value


def _sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]) -> Iterator[tuple[int, dict]]:
    """(row number, {column index: text}) for every row element, streamed."""
    with zf.open(part) as fh:
        for _, node in ET.iterparse(fh):
            if node.tag != f"{_MAIN}row":
                continue
            values = {}
            row_num = int(node.get("r", "0"))
            for i, cell in enumerate(node.iter(f"{_MAIN}c")):
                ref = cell.get("r")
                if ref:
                    letters, digits = _CELL_REF.match(ref).groups()
                    col, row_num = _column_index(letters), int(digits)
                else:
                    col = i
                value = _cell_value(cell, strings)
                if value is not None:
                    values[col] = value
            node.clear()
            yield row_num, values


def _present(values: dict[int, str]) -> dict[int, str]:
    return {i: v for i, v in values.items() if v not in MISSING_TOKENS}


def _header(rows: Iterator[tuple[int, dict]]) -> tuple[list[str], str | None]:
    """Normalized headers of a sheet, and why it is refused if it is. Reads the sheet to its
    end, since values may stand under a column without a header."""
    _, first = next(rows, (0, {}))
    raw = {i: v for i, v in first.items() if v.strip()}
    names = [normalize_header_text(raw.get(i, "")) for i in range(max(raw, default=-1) + 1)]
    filled = max((max(_present(values), default=-1) for _, values in rows), default=-1)
    if not names or "" in names or filled >= len(names):
        return names, "empty header"
    return names, "repeated header" if len(set(names)) < len(names) else None


def decode_workbook(file_name: str, content: bytes) -> Iterator[tuple]:
    """Rows of DECODED_SCHEMA for one workbook.

    Every sheet gives one row without cells, which says whether and why it is refused, and a
    sheet that isn't refused one more for each of its rows that holds a value. A file that
    can't be read to its end gives a single row without a sheet name.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        strings = _shared_strings(zf)
        sheets, date1904 = _sheets(zf)
        headers = [_header(_sheet_rows(zf, part, strings)) if name in SHEET_NAMES.values() else ([], "unknown sheet")
                   for name, part in sheets]
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, RuntimeError):
        yield (file_name, None, None, None, None, "damaged file")
        return
    for (sheet_name, part), (names, problem) in zip(sheets, headers):
        yield (file_name, sheet_name, None, None, date1904, problem)
        if problem:
            continue
        rows = _sheet_rows(zf, part, strings)
        next(rows)
        for row_num, values in rows:
            cells = {names[i]: v for i, v in _present(values).items()}
            if cells:
                yield (file_name, sheet_name, row_num, cells, date1904, None)


def _decode_batches(prefix: str = ""):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = decode_workbook(name.removeprefix(prefix), bytes(content or b""))
                while some := list(islice(rows, ROWS_AT_A_TIME)):
                    yield pd.DataFrame(some, columns=DECODED_SCHEMA.fieldNames())

    return decode


def decode_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decoded rows of every workbook under ``folder``, checkpointed once so the six sheet
    projections do not decode the files again."""
    ship_package(spark)
    checkpoint_root(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(folder) \
        .select(F.col("path").alias("file_name"), "content")
    decoded = files.mapInPandas(_decode_batches(_qualified(folder).rstrip("/") + "/"), DECODED_SCHEMA)
    return decoded.checkpoint()


def decode_files(files: DataFrame) -> DataFrame:
    """Decoded rows of workbooks that a table holds as (file_name, content), checkpointed once.

    Many workbooks fit into one part of such a table, so they are dealt out to the tasks first.
    A file without content counts as damaged.
    """
    spark = files.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = files.select("file_name", "content").repartition(tasks, "file_name")
    return dealt.mapInPandas(_decode_batches(), DECODED_SCHEMA).checkpoint()


def _qualified(folder: str) -> str:
    """The folder as the binaryFile source spells paths (with a file system scheme)."""
    folder = folder.rstrip("/")
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", folder):
        return folder
    return "file:" + os.path.abspath(folder)


def _typed(text: Column, kind: T.DataType, date1904: Column) -> Column:
    """Cell text as ``kind``; text that does not fit becomes NULL."""
    as_double = text.try_cast("double")
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.LongType):
        # Spreadsheets keep whole numbers as doubles; a fraction is no count and no id.
        return F.coalesce(text.try_cast("bigint"), F.when(as_double == F.rint(as_double), as_double.try_cast("bigint")))
    if isinstance(kind, T.DoubleType):
        return as_double
    if isinstance(kind, T.BooleanType):
        word = F.lower(F.trim(text))
        return F.when(word.isin(*TRUE_WORDS), True).when(word.isin(*FALSE_WORDS), False)
    if isinstance(kind, T.TimestampNTZType):
        epoch = F.when(date1904, F.expr("TIMESTAMP_NTZ '1904-01-01 00:00:00'")) \
            .otherwise(F.expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'"))
        # Larger day numbers lie beyond the year 9999 and are other numbers, such as 20240815.
        day = F.when(as_double.between(0, LAST_DAY), as_double)
        from_serial = F.timestamp_add("SECOND", F.round(day * 86400).cast("bigint"), epoch)
        return F.coalesce(from_serial, F.try_to_timestamp(text).cast("timestamp_ntz"))
    raise TypeError(f"no cell conversion for {kind}")


def project_sheet(decoded: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """One typed table from the decoded rows. For transactions the workbook path and row
    number fill source_file and source_row; extracted_at is not stored in workbooks.
    ``keep`` names columns of ``decoded`` to carry along."""
    sheet = SHEET_NAMES[table]
    rows = decoded.where((F.col("sheet_name") == sheet) & F.col("cells").isNotNull())
    columns = []
    for field in SCHEMAS[table].fields:
        if table == "transactions" and field.name in EXPORT_COLUMNS:
            continue
        text = F.col("cells")[field.name]
        columns.append(_typed(text, field.dataType, F.col("date1904")).alias(field.name))
    if table == "transactions":
        columns += [F.col("file_name").alias("source_file"),
                    F.col("row_num").alias("source_row"),
                    F.lit(None).cast("timestamp_ntz").alias("extracted_at")]
    return rows.select(*keep, *columns)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> dict[str, DataFrame]:
    """The six sheets of every workbook under ``folder`` as typed tables, keyed by table."""
    return typed_sheets(decode_folder(spark, folder, pattern))


def typed_sheets(decoded: DataFrame) -> dict[str, DataFrame]:
    return {table: project_sheet(decoded, table) for table in SHEET_NAMES}


def unfit_values(decoded: DataFrame) -> DataFrame:
    """(file_name, sheet_name, row_num, column_name, value) of every cell text that doesn't
    fit the type of its column and is therefore NULL in the typed table."""
    found = []
    for table, sheet in SHEET_NAMES.items():
        cells = []
        for field in SCHEMAS[table].fields:
            if table == "transactions" and field.name in EXPORT_COLUMNS:
                continue
            text = F.col("cells")[field.name]
            unfit = text.isNotNull() & _typed(text, field.dataType, F.col("date1904")).isNull()
            cells.append(F.when(unfit, F.struct(F.lit(field.name).alias("column_name"), text.alias("value"))))
        found.append(decoded.where((F.col("sheet_name") == sheet) & F.col("cells").isNotNull())
                     .select("file_name", "sheet_name", "row_num", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
                     .select("file_name", "sheet_name", "row_num", "cell.*"))
    return reduce(DataFrame.unionByName, found)


def refused_sheets(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("refused").isNotNull()).select("file_name", "sheet_name", "refused")
