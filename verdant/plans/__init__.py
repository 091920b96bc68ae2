"""Runnable jobs of ``(spark, data_dir)``: read stored tables, apply operators, publish results."""
