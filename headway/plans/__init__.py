"""Whole jobs over a folder of raw tables.

Every public function here takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per raw table, and returns a DataFrame; nothing is
collected.  ``TransitModel`` wires the operators together once so that the
jobs share one definition of each intermediate model.
"""
