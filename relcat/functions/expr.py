"""Helpers for building compact column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A value used many times in ``body`` is otherwise copied into the expression tree at
    every use, which inflates planning time and generated code. Binding it through a
    one-element ``transform`` keeps each use a single leaf.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
