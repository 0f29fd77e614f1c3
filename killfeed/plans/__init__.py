"""Runnable jobs. Each takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame; jobs that write tables return what they
wrote, read back."""
