"""Tenant write operations, validated against the tenant policy and written as new snapshots."""
