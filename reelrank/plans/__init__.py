"""Batch jobs that read a data folder, combine models and operators, and write the results."""
