"""PySpark breakage analytics for prepaid-hours subscriptions."""

from unspent.models.graph import Models
from unspent.params import Params
from unspent.session import get_spark
from unspent.sources.raw import RawTables
from unspent.sources.table import Table

__all__ = ["Models", "Params", "RawTables", "Table", "get_spark"]
