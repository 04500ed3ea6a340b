"""Tenant isolation: scoping, SQL views, isolation checks, export and offboarding."""
