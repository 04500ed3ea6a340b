"""Per-tenant and cross-tenant reports."""
