"""Logical plans: the staging models, the fact, its checks, audits and reports."""
