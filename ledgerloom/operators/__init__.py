"""Relational operators: joins, de-duplication, ordering, hierarchies."""
