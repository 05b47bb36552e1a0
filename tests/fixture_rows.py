"""A twenty-row export covering the cleaning rules, built for the tests.

The rows are made up for the tests: cancellations with both letter cases, a
NULL invoice number, anonymous stock adjustments, a 0.001 price, repeated
invoice/stock keys, the placeholder country and a customer with several
countries.
"""

from pyspark.sql import SparkSession

from tillroll.sources.staging import STAGING_SCHEMA

GOLDEN_ROWS = [
    ("100001", "A", "MUG", "10", "2010-12-01 08:00:00", "2.50", "11", "UK"),
    ("100001", "A", "MUG", "10", "2010-12-01 08:01:00", "2.50", "11", "UK"),
    ("100002", "B", "LAMP", "20", "2010-12-05 09:00:00", "10.00", "11", "UK"),
    ("100003", "B", "LAMP", "5", "2010-12-10 10:00:00", "10.00", "12", "France"),
    ("100004", "A", "mug", "60", "2010-12-20 11:00:00", "2.50", "13", "Germany"),
    ("100005", "B", "LAMP", "3", "2011-01-04 12:00:00", "10.00", "12", "France"),
    ("100006", "POST", "POSTAGE", "1", "2011-01-15 12:00:00", "18.00", "13", "Germany"),
    ("100007", "A", "MUG", "8", "2011-01-20 12:00:00", "2.50", "14", "Unspecified"),
    ("100008", "P", "PAD", "1", "2011-03-02 12:00:00", "0.001", "15", "Spain"),
    ("100009", "B", "LAMP", "1", "2011-04-01 09:00:00", "10.00", "16", "Italy"),
    ("100010", "B", "LAMP", "4", "2012-01-05 09:00:00", "10.00", "12", "Belgium"),
    ("c100011", "A", "MUG", "2", "2012-01-09 09:00:00", "2.50", "17", "UK"),
    ("C100012", "A", "MUG", "-2", "2011-01-05 09:00:00", "2.50", "11", "UK"),
    ("C100013", "B", "LAMP", "-1", "2011-01-06 09:00:00", "10.00", "18", "Norway"),
    (None, "A", "MUG", "1", "2011-01-07 09:00:00", "2.50", "11", "UK"),
    ("100014", "N", None, "-5", "2011-01-08 09:00:00", "0", None, "UK"),
    ("100015", "N", None, "3", "2011-01-09 09:00:00", "0", None, "UK"),
    ("100016", "N", "VASE", "1", "2011-01-10 09:00:00", "4.00", None, "UK"),
    ("100017", "A", "MUG", "6", "2011-01-25 09:00:00", "0", "19", "UK"),
    ("100018", "B", "LAMP", "1", "2010-12-03 09:00:00", "10.00", "11", "UK"),
]


def frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def golden(spark: SparkSession):
    return frame(spark, GOLDEN_ROWS)
