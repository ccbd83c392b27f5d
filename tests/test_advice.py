"""Action plans, unclaimed names and lookalike names on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from supplyline.plans import dependency_jobs

DEPS = "manifest_id long, format string, ecosystem string, package_name string, spec string, version string"
VERSION = "ecosystem string, package_name string, version string"


def _day(n):
    return dt.datetime(2026, 1, n)


def _one_slip(a, b):
    """Whether one edit turns ``a`` into ``b``, by trying them all."""
    letters = set(a + b)
    drops = {a[:i] + a[i + 1 :] for i in range(len(a))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    puts = {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    return a != b and b in drops | swaps | puts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_dependency_gets_one_action(spark, data_root, folder):
    folder = str(data_root / folder)
    plan = dependency_jobs.dependency_action_plan(spark, folder).cache()
    assert plan.count() == dependency_jobs.manifest_dependencies(spark, folder).count()
    assert plan.where("(action IN ('keep', 'move')) != (target_version IS NOT NULL)").count() == 0
