"""Sales-funnel and target-attainment reporting on Apache Spark."""

from funnelboard.settings import DateRange, ReportSpec
from funnelboard.sources.tables import Tables

__all__ = ["DateRange", "ReportSpec", "Tables"]
