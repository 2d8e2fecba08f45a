"""End-to-end jobs: each takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and returns the result as a lazy DataFrame (jobs that maintain tables write
them first and return what they wrote)."""
