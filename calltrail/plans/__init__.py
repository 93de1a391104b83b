"""Runnable jobs.  Each query function takes ``(spark, data_dir)``, reads the
landed tables under ``data_dir`` and returns its result as a DataFrame."""
