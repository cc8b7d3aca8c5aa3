"""Reading report XML: Windows-1252 text, empty elements, missing lists and a report with no records."""

from ledgerframe.sources.report_xml import read_report_xml

SCHEMA = "id bigint, name string, amount decimal(18,2), lines array<struct<n:int,text:string>>"


def write(path, text, encoding):
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_read_windows_1252_and_empty(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # made-up extract in the publisher layout
    write(folder / "a.xml", """<?xml version="1.0" encoding="windows-1252"?>
<LIST_G_DOC>
  <G_DOC><ID>1</ID><NAME>Peña Trading</NAME><AMOUNT>12.50</AMOUNT>
    <LIST_G_LINES><G_LINES><N>1</N><TEXT>café</TEXT></G_LINES><G_LINES><N>2</N><TEXT></TEXT></G_LINES></LIST_G_LINES>
  </G_DOC>
  <G_DOC><ID>2</ID><NAME></NAME><AMOUNT>3.00</AMOUNT></G_DOC>
</LIST_G_DOC>
""", "cp1252")
    empty = tmp_path / "empty"
    empty.mkdir()
    write(empty / "b.xml", '<?xml version="1.0" encoding="windows-1252"?>\n<LIST_G_DOC>\n</LIST_G_DOC>\n', "cp1252")
    rows = sorted(read_report_xml(spark, [str(folder), str(empty)], "doc", SCHEMA, encoding="windows-1252").collect())
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].name == "Peña Trading" and str(rows[0].amount) == "12.50"
    assert [(x.n, x.text) for x in rows[0].lines] == [(1, "café"), (2, None)]
    assert rows[1].name is None and rows[1].lines == []
