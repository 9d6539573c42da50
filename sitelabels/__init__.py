"""Map labels, screening and monitoring statistics for environmental laboratory results."""

from sitelabels.session import build_session
from sitelabels.sources.tables import LabTables
from sitelabels.spec import ReportSpec

__all__ = ["LabTables", "ReportSpec", "build_session"]
