"""Workbooks written and read back, with texts that XML and file names do not keep by themselves."""

from __future__ import annotations

import collections

from carebook.plans import storage, workforce
from carebook.session import fresh_path
from carebook.sources.workbook import read_workbooks
from carebook.sources.workbook_writer import write_workbooks


def test_full_sheets_go_on_and_texts_stay_exact(spark):
    texts = [" a ", "a", "A", "", None, "<&\">", "x\r\ny\tz", "\x01_x0041_ _x", "é\U0001F600￿", "NaN"]
    rows = [(t, i, None if i == 3 else i / 7, texts[(i + 4) % 10]) for i, t in enumerate(texts * 3)] + [("L1", i, 0.1 + i, "b") for i in range(95)]
    folder = fresh_path(spark, "workbook-test")
    files = write_workbooks(spark.createDataFrame(rows, "place string, n long, share double, note string"), folder, "place",
                            {"n": "N", "share": "The Share", "note": " Note ", "place": "Place"}, lines=11)
    sizes = {r.file: r.rows for r in files.collect()}
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) <= 10
    assert len({name.split("_")[-3] for name in sizes}) == 11  # one digest for each place, null included
    back = read_workbooks(spark, f"{folder}/workbooks", ["place", "n", "the_share", "note"], keep_empty=True)
    assert {r.source_file.split("/")[-1] for r in back.collect()} == set(sizes)
    got = collections.Counter((r.place, int(r.n), r.the_share and float(r.the_share), r.note) for r in back.collect())
    assert got == collections.Counter(rows)


def test_report_holds_every_row_once(spark, odd_dir):
    got = storage.contribution_workbook_report(spark, odd_dir).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, workforce.location_contribution(spark, odd_dir).collect()))
