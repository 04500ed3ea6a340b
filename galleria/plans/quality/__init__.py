"""Constraint checks, audits and data profiling."""
