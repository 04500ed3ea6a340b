"""Spark jobs for multi-tenant shop data."""

from galleria.plans.tenancy.scoping import scope_shop
from galleria.plans.tenancy.views import TenantSession
from galleria.session import build_session
from galleria.shop import Shop, read_shop
from galleria.sources.snapshot import CheckFailed, open_snapshot

__all__ = [
    "CheckFailed",
    "Shop",
    "TenantSession",
    "build_session",
    "open_snapshot",
    "read_shop",
    "scope_shop",
]
