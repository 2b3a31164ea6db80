"""Cursor increments count rows as a multiset and take the next mark from the whole source."""

import datetime as dt

from rows import extract_row, extracts

from brasserie.sources.extracts import incremental_extract


def test_boundary_rows_already_landed_are_subtracted_once_each(spark):
    mark = dt.datetime(2025, 6, 1)
    at_mark = extract_row("A", last_updated="2025-06-01 00:00:00")
    after = extract_row("B", last_updated="2025-06-02 00:00:00")
    before = extract_row("C", last_updated="2025-05-01 00:00:00")
    undated = extract_row("D", last_updated=None)
    source = extracts(spark, at_mark, at_mark, at_mark, after, before, undated)
    landed = extracts(spark, at_mark, before)
    got = incremental_extract(source, landed, "last_updated", mark).collect()
    assert sorted(r.order_id for r in got) == ["A", "A", "B"]
    assert {r.next_mark for r in got} == {dt.datetime(2025, 6, 2)}
