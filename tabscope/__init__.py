"""tabscope: profile, explore and catalog tables of any size on Apache Spark.

Every operator takes Spark DataFrames and returns Spark DataFrames. The heavy
work (scans, aggregations, joins, windows) runs on the cluster; only results
bounded by the number of columns or by a top-k ever reach the Spark driver.
"""

__version__ = "0.1.0"
