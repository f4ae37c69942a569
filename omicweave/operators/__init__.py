"""Domain-agnostic DataFrame operators.

All operators tolerate data skew: they stay parallel when one key accounts for a large share of the rows.
"""
