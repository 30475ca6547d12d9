"""Find a job of (spark, data_dir) by its name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "blocks", "breakdowns", "cost_kpis", "experiment", "marts", "profile", "quality",
    "scorecard", "support_kpis", "trends",
]


def job_named(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"supportlens.plans.{m}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)
