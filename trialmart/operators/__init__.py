"""Reusable DataFrame operators: nested access, dimensional modelling, ranking,
quality checks, joins, statistics, graphs and sampling."""
