"""ledgerframe: ERP finance and manufacturing reports as Spark jobs.

Each report is a function that reads the ERP extract tables (see
``ledgerframe.schemas``) and returns a Spark DataFrame.  The reports are
grouped by business area in ``ledgerframe.plans``; the reusable table
operators they are built from live in ``ledgerframe.operators`` and the
column-level building blocks (money rounding, amounts in words, date
parsing, address cleaning) in ``ledgerframe.functions``.
"""

from ledgerframe.session import build_session
from ledgerframe.sources.tables import Tables

__all__ = ["Tables", "build_session"]
