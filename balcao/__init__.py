"""Balcão: Spark pipelines that turn raw retail exports into validated tables and reports."""

from balcao.plans.tables import Tables
from balcao.policy import Period, Policy, SegmentLimits
from balcao.session import build_session
from balcao.sources.warehouse import Warehouse

__all__ = ["Period", "Policy", "SegmentLimits", "Tables", "Warehouse", "build_session"]
