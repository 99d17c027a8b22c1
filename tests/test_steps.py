import pytest
from pyspark.sql.functions import col

from loglathe.functions.time import http_time, iso8601
from loglathe.operators.routing import Routes
from loglathe.sources.schemas import HITS
from tests.support import records, collect_tuples, parse_utc


def test_assigns_first_matching_route(spark):
    routes = Routes("rest", {"big": "n > 10", "positive": col("n") > 0})
    df = spark.createDataFrame([(20,), (5,), (-1,), (None,)], "n int")
    assert collect_tuples(routes.assign(df), "route") == [
        ("big",),
        ("positive",),
        ("rest",),
        ("rest",),
    ]
