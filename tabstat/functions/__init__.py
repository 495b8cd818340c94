"""Scalar functions that take and return SQL expressions, so evaluation stays inside the JVM."""
