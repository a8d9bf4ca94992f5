"""Tillhouse: a PySpark retail data warehouse with reporting and KPI measures."""

from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.subtotals import Totals
from tillhouse.session import build_session
from tillhouse.settings import Period, Settings
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import build_star
from tillhouse.star.model import SourceStar, Star, StoredStar
from tillhouse.star.slicers import Between, Slicers
from tillhouse.star.storage import open_star, publish_star

__all__ = [
    "Between",
    "Period",
    "Settings",
    "Slicers",
    "SourceStar",
    "Sources",
    "Star",
    "StoredStar",
    "Totals",
    "Warehouse",
    "build_session",
    "build_star",
    "evaluate",
    "open_star",
    "publish_star",
]
