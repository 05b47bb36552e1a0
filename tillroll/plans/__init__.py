"""Jobs: each takes a SparkSession and a data folder, reads the stored
tables and returns the result DataFrame of one report or pipeline step."""
