"""Writers for the tab-separated report format."""

from tradewind.sinks.text import (
    overwrite_report,
    write_report,
    write_single_file,
)

__all__ = ["overwrite_report", "write_report", "write_single_file"]
