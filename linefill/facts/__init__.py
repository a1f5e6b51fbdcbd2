"""Transforms that build the four monthly fact tables and their lineage from accepted rows.

Flow is attributed to the key point where it was measured. Capacity is scoped to either a key point or a whole system,
and system capacity is never reported as key point capacity. Null means "not reported" and is distinct from zero.
"""
