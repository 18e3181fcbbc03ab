"""Built-in queries. Each takes a SparkSession and a directory of the standard tables, and returns a DataFrame.

Queries that run a job give it a scratch folder in shared storage, which is retained until the application ends.
For streaming jobs, the input table is replayed in arrival order, with a restart between loads.
"""
