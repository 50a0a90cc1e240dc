"""Cache expensive objects, such as models, for the lifetime of a Python worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import TypeVar

Loaded = TypeVar("Loaded")

_CACHE_NAME = "broadsheet_worker_store"


def get_or_load(key: Hashable, loader: Callable[[], Loaded]) -> Loaded:
    """Return this process's cached value for ``key``, calling ``loader`` on a cache miss.

    Keys should contain only built-in types. Task code is pickled by value and gets fresh globals each time, so the
    cache is stored in a separate module.
    """
    cache = vars(
        sys.modules.setdefault(_CACHE_NAME, types.ModuleType(_CACHE_NAME))
    ).setdefault("loaded", {})
    if key not in cache:
        cache[key] = loader()
    return cache[key]
