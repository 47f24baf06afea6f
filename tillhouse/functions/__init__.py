"""Row-level rules and measures as Spark SQL expressions.

Each function takes and returns SQL strings, so DataFrame code, streaming queries and catalog
views share one definition and all evaluation stays in the JVM.
"""
