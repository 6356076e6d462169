"""Physical plans of the catalogue tables: no Python evaluation once the registry
settings are pinned, and no code-byte column crossing a shuffle."""

from __future__ import annotations

import os
import re

import pytest

from relcat.plans.catalog import CatalogBuild


def _formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _exchange_inputs(plan: str) -> list[str]:
    """The 'Input' line of every Exchange node in a formatted plan."""
    inputs = []
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        if re.match(r"\(\d+\) (Exchange|ShuffleExchange)", block):
            found = re.search(r"^Input \[\d+\]: \[(.*)\]$", block, re.M)
            if found:
                inputs.append(found.group(1))
    return inputs


@pytest.mark.parametrize("table", ["libraries", "releases", "drivers", "symbols", "dependencies"])
def test_catalogue_plans(spark, data_dir, capsys, table):
    build = CatalogBuild.shared(spark, os.path.join(data_dir, "sf0.001"))
    plan = _formatted(build.tables()[table], capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for columns in _exchange_inputs(plan):
        assert not re.search(r"\bcode#", columns), columns
    assert _exchange_inputs(plan) or table in ("libraries",)
