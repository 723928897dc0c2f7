"""Restartable batch jobs that load and publish warehouse tables."""
