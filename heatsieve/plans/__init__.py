"""Built-in queries. Each takes a SparkSession and a `Dataset` directory and returns a DataFrame.

Queries that stream or persist data read their result back from storage. They take a `work_dir`
for outputs and checkpoints, and resume from it when rerun. If it is omitted, they use a temporary
directory that is deleted when the application exits.
"""
