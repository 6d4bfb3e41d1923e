"""Batch jobs and their orchestration, connecting operators to inputs and warehouse tables."""
