"""Scheduled report runs: dated outputs, reruns and other dates."""

from __future__ import annotations

from ledgerloom.plans import scheduled_reports


def test_rerun_replaces_its_own_date_only(spark, odd_dir, tmp_path, monkeypatch):
    def sized(spark, root, as_of):
        return spark.range(size).withColumnRenamed("id", "row_order")
    sized.__name__ = "sized_job"
    monkeypatch.setitem(scheduled_reports.REPORT_GROUPS, "small", (sized,))
    target = str(tmp_path)
    for size, day in ((3, "2026-12-14"), (5, "2026-12-15"), (0, "2026-12-15")):
        row, = scheduled_reports.write_reports(spark, odd_dir, target, "small", day).collect()
        assert tuple(row) == ("small", "sized", size)

    def rows(day):
        return [r["row_order"] for r in scheduled_reports.current_report(spark, target, "small", day, "sized").collect()]
    assert rows("2026-12-14") == [0, 1, 2] and rows("2026-12-15") == []
    assert scheduled_reports.write_reports(spark, odd_dir, target, "none").isEmpty()


def test_every_group_writes_its_reports(spark, odd_dir):
    for group, reports in scheduled_reports.REPORT_GROUPS.items():
        listed = scheduled_reports.scheduled_reports_job(spark, odd_dir, group, "2026-11-20").collect()
        assert [r["report"] + "_job" for r in listed] == [job.__name__ for job in reports]
        assert all(r["rows"] > 0 for r in listed if r["report"] != "new_orders_report")
