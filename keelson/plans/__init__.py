"""Whole jobs.  Each public function takes ``(spark, data_dir)`` -- the folder
holding the raw tables -- and returns a DataFrame."""
