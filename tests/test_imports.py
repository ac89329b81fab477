"""Every library module imports on its own."""

from __future__ import annotations

import importlib
import pkgutil

import oncelog


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(oncelog.__path__, "oncelog.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
