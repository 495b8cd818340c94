"""Job definitions. Each job takes a SparkSession and an input directory, and returns its main result.

Jobs that write additional tables or files also take an ``output_dir``.
"""
