"""Decoding workbook parts the way spreadsheet programs store them."""

from kobo.sources.workbooks import read_workbooks


def test_decoder_reads_shared_strings_booleans_formulas_and_1904_dates(spark, tmp_path):
    import zipfile

    from kobo.sources.workbooks import decode_workbook

    # Made-up workbook: shared strings, a boolean, a cached formula string, an error cell,
    # a sparse row, a missing-value token and the 1904 date epoch.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
             '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
             '<row r="2"><c r="A2"><v>5</v></c><c r="B2" t="b"><v>1</v></c>'
             '<c r="C2" t="str"><f>A2</f><v>Ada</v></c><c r="D2"><v>0</v></c></row>'
             '<row r="4"><c r="A4"><v>6</v></c><c r="C4" t="e"><v>#DIV/0!</v></c>'
             '<c r="D4" t="s"><v>4</v></c></row>'
             "</sheetData></worksheet>")
    strings = (f'<sst xmlns="{main}"><si><t>Date</t></si><si><t>Is Weekend</t></si>'
               '<si><r><t>Month </t></r><r><t>Name</t></r></si><si><t>Year</t></si>'
               "<si><t>N/A</t></si></sst>")
    path = tmp_path / "book.xlsx"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}">'
                    '<workbookPr date1904="1"/><sheets><sheet name="Date_Table" sheetId="1" '
                    'r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship '
                    'Id="rId1" Type="x" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", strings)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    rows = list(decode_workbook("book.xlsx", path.read_bytes()))
    assert rows == [
        ("book.xlsx", "Date_Table", None, None, True, None),
        ("book.xlsx", "Date_Table", 2, {"date": "5", "is_weekend": "true", "month_name": "Ada",
                                        "year": "0"}, True, None),
        ("book.xlsx", "Date_Table", 4, {"date": "6"}, True, None),
    ]
    typed = read_workbooks(spark, str(tmp_path))["date_table"].collect()
    assert [r["date"].isoformat() for r in typed] == ["1904-01-06T00:00:00", "1904-01-07T00:00:00"]
    assert typed[0]["is_weekend"] is True and typed[1]["month_name"] is None


def _write_book(path, sheets):
    """A workbook of text cells: {sheet name: rows, the header first}."""
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets))
    parts = "".join(f'<Relationship Id="r{i}" Type="x" Target="sheet{i}.xml"/>' for i in range(len(sheets)))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">{parts}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>"
                            for row in rows)
            zf.writestr(f"xl/sheet{i}.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')


def test_load_reports_refused_sheets_and_unfit_values(spark, tmp_path):
    from kobo.plans.workbook_load import load_workbooks

    # Made-up workbooks; "many" and "soon" are deliberately no numbers or dates.
    _write_book(tmp_path / "a.xlsx", {
        "Transactions": [["Transaction ID", "Quantity", "Transaction Status", "NA"],
                         ["t1", "many", "Delivered", "x"], ["t2", "2", "Returned", ""], ["t3", "NA", "", ""]],
        "Products": [["Product ID", "Product Name", ""], ["1", "Soap", "lost"]],
        "Distributors": [["Distributor ID", "Onboarding Date", ""], ["1", "soon", ""]],
        "Salespersons": [["Region", "region"], ["North", "South"]],
        "Notes": [["Anything"], ["at all"]],
    })
    (tmp_path / "b.xlsx").write_bytes((tmp_path / "a.xlsx").read_bytes()[:400])
    report = {(r["file_name"], r["sheet_name"]): (r["status"], r["n_rows"], r["n_unfit"])
              for r in load_workbooks(spark, str(tmp_path)).collect()}
    assert report == {
        ("a.xlsx", "Transactions"): ("loaded", 2, 1), ("a.xlsx", "Products"): ("bad_header", 0, 0),
        ("a.xlsx", "Distributors"): ("loaded", 1, 1), ("a.xlsx", "Salespersons"): ("bad_header", 0, 0),
        ("a.xlsx", "Notes"): ("unknown_sheet", 0, 0), ("b.xlsx", None): ("damaged_file", 0, 0)}
    assert {tuple(r) for r in spark.table("raw.unfit_values").select("column_name", "value").collect()} \
        == {("quantity", "many"), ("onboarding_date", "soon")}
    loaded = spark.table("raw.raw_transactions").orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["distributor_id"], r["is_missing_distributor"]) for r in loaded] \
        == [("t1", "Unknown", True), ("t3", "Unknown", True)]
    assert spark.table("raw.raw_products").count() == 0


def test_load_from_a_table_of_files(spark, tmp_path):
    from kobo.plans.workbook_load import load_workbook_files

    # Made-up workbook; "soon" is deliberately no date.
    _write_book(tmp_path / "a.xlsx", {"Distributors": [["Distributor ID", "Onboarding Date"], ["1", "soon"], ["2", ""]],
                                      "products": [["Product ID"], ["1"]]})
    content = (tmp_path / "a.xlsx").read_bytes()
    files = spark.createDataFrame([("in/a.xlsx", content), ("in/cut.xlsx", content[:300]), ("in/none.xlsx", None)],
                                  "file_name string, content binary")
    assert {tuple(r) for r in load_workbook_files(spark, files).collect()} == {
        ("in/a.xlsx", "Distributors", "loaded", 2, 1), ("in/a.xlsx", "products", "unknown_sheet", 0, 0),
        ("in/cut.xlsx", None, "damaged_file", 0, 0), ("in/none.xlsx", None, "damaged_file", 0, 0)}
    assert {r["distributor_id"] for r in spark.table("raw.raw_distributors").collect()} == {1, 2}
