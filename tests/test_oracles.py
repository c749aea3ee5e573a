"""Every job that has reference SQL returns exactly the rows the SQL states,
on regular tables and on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from compare import compare, data_root, duck
from regaudit.plans import inventory_jobs, lineage_jobs, registry_jobs, run_jobs
from regaudit.plans.oracle import sql_names, sql_text

JOB_MODULES = (registry_jobs, run_jobs, lineage_jobs, inventory_jobs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    ok, detail = compare(job(name)(spark, root), duck(root), sql_text(name))
    assert ok, f"{name} on {folder}: {detail}"
