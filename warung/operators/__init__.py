"""Reusable DataFrame operators: cleansing, profiling, quantiles, reshaping, encoding."""
