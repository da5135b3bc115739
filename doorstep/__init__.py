"""Doorstep: a household audience and ad attribution warehouse on Apache Spark."""

from doorstep.environment import Delivery, Environment
from doorstep.plans.runs import BuildError, RunReport, run
from doorstep.plans.warehouse import Warehouse
from doorstep.session import build_session

__all__ = [
    "BuildError",
    "Delivery",
    "Environment",
    "RunReport",
    "Warehouse",
    "build_session",
    "run",
]
