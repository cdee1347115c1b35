"""Shared table operators: DataFrame in, DataFrame out, no actions."""
