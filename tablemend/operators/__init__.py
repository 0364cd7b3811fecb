"""Generic table operators: lookups, joins and row changes with SQL NULL semantics."""
