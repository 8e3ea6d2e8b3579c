"""Checks on raw loads, tests on models, and diagnostics that explain their failures."""

WARN = "warn"
ERROR = "error"
