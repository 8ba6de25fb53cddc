"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file beside the operators states one job's result over the
source tables registered as views under their own names.  Tests run the SQL
in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                          "operators", "sql")


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL text}`` for every job with reference SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_FOLDER)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_FOLDER, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
