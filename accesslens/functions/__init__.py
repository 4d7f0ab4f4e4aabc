"""Column-expression builders.

Almost everything here returns a ``pyspark.sql.Column`` built from built-in
functions, which runs inside whole-stage codegen.  Two modules hold plain Python
for what Spark has no function for: ``html`` reads listing pages, and ``ipv6``
reads addresses, once per distinct one.
"""
