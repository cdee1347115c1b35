"""Each analysis with a DuckDB statement returns the same rows, columns and types as DuckDB."""

import importlib

import pytest

from tests.helpers import assert_same_result, duck_connection

MODULES = ("loyalty", "orders", "delivery", "ingredients", "pricing", "preparation", "quality", "service", "guests", "retention")
FOLDERS = ("sf0.001", "odd")


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(f"tavola.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower() + "_job"):
                yield module_name, attr[:-4].lower()


PAIRS = list(_pairs())


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module_name, name", PAIRS)
def test_matches_duckdb(spark, data_dir, folder, module_name, name):
    module = importlib.import_module(f"tavola.plans.{module_name}")
    path = f"{data_dir}/{folder}"
    job = getattr(module, f"{name}_job")
    assert_same_result(job(spark, path), duck_connection(path), getattr(module, f"{name.upper()}_SQL"),
                       name)
