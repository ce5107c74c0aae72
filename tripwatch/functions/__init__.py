"""Helpers for building Spark SQL expressions.

Unless noted otherwise, these helpers take and return SQL strings, so they can be composed inside
``selectExpr``, ``where`` and ``expr``. None depends on the session's time zone or ANSI mode.
"""
