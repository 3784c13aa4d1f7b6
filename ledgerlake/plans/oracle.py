"""DuckDB SQL that states independently what some queries return.

Each ``<query>.sql`` file beside this module runs over the bronze tables
registered as views under their own names (UTC timestamps, as_of
2025-01-01 00:00:00) and is compared with the Spark job in the tests.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load_oracles() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
