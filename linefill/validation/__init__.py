"""Validation of each delivery against its data contract.

A row-level error quarantines the row, a delivery-level error is fatal for the delivery, and warnings are informational
only. Values are never corrected.
"""
