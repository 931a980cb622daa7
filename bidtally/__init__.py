"""PySpark warehouse jobs for an ad exchange: loads, aggregates, data quality checks, retention and streaming."""

from bidtally.functions.sampling import SampleRates
from bidtally.hours import Hours
from bidtally.session import build_session
from bidtally.sources.inputs import Inputs
from bidtally.sources.tables import Warehouse

__all__ = ["Hours", "Inputs", "SampleRates", "Warehouse", "build_session"]
