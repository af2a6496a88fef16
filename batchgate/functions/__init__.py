"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions and returns one. Using strings instead of ``Column`` objects lets
contracts, metrics and checks be declared as plain values before a SparkSession exists, and lets
an aggregation over hundreds of expressions be sent to the JVM in a single call.
"""
