"""Lotwatch ranks a city's land parcels by demolition risk using Apache Spark."""

from lotwatch.features.table import build_feature_table, labelled_features
from lotwatch.model.growth import BoostSettings
from lotwatch.model.risk import RiskModel
from lotwatch.session import create_session
from lotwatch.sources.tables import SourceFolder
from lotwatch.study import DateRange, Study

__version__ = "0.1.0"

__all__ = [
    "BoostSettings",
    "DateRange",
    "RiskModel",
    "SourceFolder",
    "Study",
    "build_feature_table",
    "create_session",
    "labelled_features",
]
