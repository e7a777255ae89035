"""Batch jobs. Each reads its inputs, applies the operators and publishes the result to the lake."""
