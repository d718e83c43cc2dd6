"""Analyses of the price series in Silver."""
