"""Batch jobs that write data. Each takes inputs and outputs as arguments and is safe to rerun."""
