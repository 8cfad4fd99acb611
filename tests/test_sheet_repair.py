"""Repaired sheets: sections found, order restored, and nothing left to repair."""

from __future__ import annotations

from seqdock.operators.sheet_repair import repair_sample_sheets


def test_sections_are_found_and_ordered(spark):
    # made-up sheet for the test, with the defects of spreadsheet exports
    text = "\ufeffnote\r\n[data],,\r\nSample_ID,index,,\r 1,ACGT , ,\n7\n\n[READS],\n76,,\n8\n[Header]\n ,\n"
    sheets = spark.createDataFrame([("j", 1, "s.csv", text), ("k", 2, "t.csv", None), ("l", 3, "u.csv", "")], "job_id string, file_id long, name string, content string")
    found = {r.job_id: r for r in repair_sample_sheets(sheets).collect()}
    assert found["j"].content == "[Header]\n[Reads]\n76\n08\n[Data]\nSample_ID,index\n1,ACGT\n7,\n"
    assert (found["j"].samples_before, found["j"].samples_after) == (0, 2)
    assert set(found) == {"j", "l"} and found["l"].content == ""
