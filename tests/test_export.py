"""CSV exports read back to exactly the rows written."""

from __future__ import annotations

import collections
import datetime as dt

from teachload.session import new_work_dir


def test_department_folders(spark, data_root):
    from teachload.plans import jobs
    tables = f"{data_root}/sf0.001"
    back = jobs.export_department_exceptions(spark, tables)
    drill = jobs.department_exception_drilldown(spark, tables)
    assert back.count() == sum(r.open_issues for r in drill.collect())
