"""Batch jobs that combine sources and operators. Each can be safely interrupted and rerun."""
