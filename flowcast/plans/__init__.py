"""Report plans and the ``(spark, data_dir)`` jobs that run them."""
