"""Expressions that run inside the JVM. Their arguments are column names or SQL text.

Those that go into larger expressions, conditions or stored views return SQL text; the others return a ``Column``.
"""
