"""Slowly changing dimensions and text anonymisation on PySpark."""

from dimkeeper.dimension import ACTIVE_FLAG, IS_CURRENT, OPEN_END, Dimension, Flag
from dimkeeper.errors import LoadRefused
from dimkeeper.feed import Feed
from dimkeeper.functions.masking import DEFAULT_MASKING, Masking
from dimkeeper.operators.phrases import Gazetteer
from dimkeeper.operators.tagging import anonymize, gazetteer_tagger
from dimkeeper.operators.type1 import Absent
from dimkeeper.plans.anonymizing import anonymize_table
from dimkeeper.plans.configured import ConfiguredLoad
from dimkeeper.plans.loads import catch_up, load_type1, load_type2
from dimkeeper.sources.readers import read_source
from dimkeeper.sources.scratch import Scratch
from dimkeeper.sources.tables import Table
from dimkeeper.sources.warehouse import Warehouse

__all__ = [
    "ACTIVE_FLAG",
    "DEFAULT_MASKING",
    "IS_CURRENT",
    "OPEN_END",
    "Absent",
    "ConfiguredLoad",
    "Dimension",
    "Feed",
    "Flag",
    "Gazetteer",
    "LoadRefused",
    "Masking",
    "Scratch",
    "Table",
    "Warehouse",
    "anonymize",
    "anonymize_table",
    "catch_up",
    "gazetteer_tagger",
    "load_type1",
    "load_type2",
    "read_source",
]
