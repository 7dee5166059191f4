"""Every named job, found in the plan modules.

A job is a public function of a plan module whose first two parameters are
``spark`` and ``data_dir`` and which returns a DataFrame.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

PLAN_MODULES = ["reports", "activity", "prices", "topics", "quality", "advice", "holdings", "approx", "catalog"]


def jobs() -> dict[str, Callable]:
    """Job name -> function, in module order."""
    found: dict[str, Callable] = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"stockpulse.plans.{module_name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns_frame = returns == "DataFrame" or getattr(returns, "__name__", "") == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found
