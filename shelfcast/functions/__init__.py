"""Column-level building blocks: parsing, calendar, metrics and array math.

Everything here returns Spark ``Column`` expressions, so it runs inside
whole-stage code generation with no Python in the hot path.
"""
