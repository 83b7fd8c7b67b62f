"""Every query with check SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows, duck_over

MODULES = ["catalog", "sales", "clickstream", "quality", "orders", "streams", "insights", "analytics"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"martlake.jobs.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if getattr(getattr(mod, name, None), "__module__", None) == mod.__name__:
                    cases.append(pytest.param(m, name, id=name))
    return cases


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_over(path)


@pytest.mark.parametrize("module,name", _cases())
def test_query_matches_duckdb(spark, folder, module, name):
    path, con = folder
    mod = importlib.import_module(f"martlake.jobs.{module}")
    result = getattr(mod, name)(spark, path)
    assert_same_rows(result, con, getattr(mod, name.upper() + "_SQL"))
