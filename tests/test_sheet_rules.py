"""Sheet parsing rules on made-up sheets: strict by default, lenient on request."""

from __future__ import annotations

from seqdock.operators import sheets

# A made-up sheet exported from a spreadsheet: padding commas on every line.
PADDED = (
    "[Header],,,\r\n"
    "Date,2025-03-14,,,\r\n"
    "[Reads],,,\r\n"
    "76,,,\r\n"
    "[Data],,,\r\n"
    "Sample_ID,Sample_Name,index,,\r\n"
    "1,liver,ACGTACGT,,\r\n"
)


def _lines(spark, content, lenient):
    chosen = spark.createDataFrame([("j", 1, "SampleSheet.csv", content)], "job_id string, file_id long, name string, content string")
    return sheets.sheet_lines(chosen, lenient=lenient)


def test_strict_rules_keep_padding(spark):
    lines = _lines(spark, PADDED, lenient=False)
    assert {r.section for r in lines.collect()} == {"none"}
    assert sheets.sheet_reads(lines).count() == 0


def test_lenient_rules_strip_padding(spark):
    lines = _lines(spark, PADDED, lenient=True)
    assert [(r.read_no, r.cycles) for r in sheets.sheet_reads(lines).collect()] == [(1, 76)]
    header = {r.key: r.value for r in sheets.sheet_header(lines).collect()}
    assert header == {"Date": "2025-03-14"}
    rows = sheets.sheet_samples(lines).collect()
    assert [dict(r.fields) for r in rows] == [{"Sample_ID": "1", "Sample_Name": "liver", "index": "ACGTACGT"}]
    assert sheets.sheet_rejects(lines).count() == 0
