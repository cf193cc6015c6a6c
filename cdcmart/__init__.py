"""A layered retail data warehouse built on PySpark from a change data capture (CDC) feed."""

from cdcmart.plans.refresh import catch_up
from cdcmart.plans.runner import run
from cdcmart.plans.scope import Scope
from cdcmart.plans.strategies import RunOptions
from cdcmart.plans.warehouse import Warehouse
from cdcmart.session import build_session
from cdcmart.sources.feed import Sources

__all__ = [
    "RunOptions",
    "Scope",
    "Sources",
    "Warehouse",
    "build_session",
    "catch_up",
    "run",
]
