"""Analyses of each business domain, as DataFrame functions and ``(spark, root)`` jobs."""
