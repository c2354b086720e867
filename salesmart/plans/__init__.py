"""Batch jobs that load sales from landing files through the bronze, silver and gold layers."""
