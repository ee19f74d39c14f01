"""Column expressions built from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it runs inside the
JVM (and, apart from array lambdas, inside whole-stage code generation) on
whatever DataFrame it is applied to, batch or streaming.
"""
