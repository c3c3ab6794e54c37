"""Spark jobs that track a multi-currency investment portfolio and report on it in Norwegian kroner."""

from kronefolio.models.portfolio import Portfolio
from kronefolio.session import build_session
from kronefolio.warehouse import Warehouse

__all__ = ["Portfolio", "Warehouse", "build_session"]
