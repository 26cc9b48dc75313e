"""The batch jobs that move data through the lake.

Every job takes its run time as an argument, writes its data before its ledger rows, and can be
rerun after a failure at any point without losing or duplicating rows.
"""
