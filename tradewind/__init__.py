"""tradewind: Spark jobs that clean raw international trade records and report on them.

The library is a set of DataFrame-to-DataFrame functions built from Spark's
built-in expressions, plus writers for the tab-separated report format, a
one-scan batch runner, an incremental summary merger and streaming versions
of the reports. The names below are the usual starting points.
"""

from tradewind.plans.batch import REPORT_COLUMNS, run_all_reports
from tradewind.session import build_session
from tradewind.sources.lines import scan_lines
from tradewind.sources.trades import parse_trade_lines, trades_from_lines

__version__ = "0.1.0"

__all__ = [
    "REPORT_COLUMNS",
    "build_session",
    "parse_trade_lines",
    "run_all_reports",
    "scan_lines",
    "trades_from_lines",
]
