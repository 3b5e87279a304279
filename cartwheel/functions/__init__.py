"""Column expressions shared by batch and streaming operators.

Everything here returns a ``Column`` built from Spark built-ins, so it runs in
the JVM inside whole-stage code generation and needs no Python per row.
"""
