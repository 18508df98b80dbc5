"""Pipelines and reports built from the operators: rotation, load, export and audits."""
