"""Migrate single-tenant data to multiple tenants."""
