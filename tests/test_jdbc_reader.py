"""The range-partitioned JDBC reader passes the right split to Spark.

No database is used: a stand-in session records the reads it is asked for
and answers the bounds query with made-up values.
"""

from __future__ import annotations

from wayfare.sources.jdbc import read_jdbc_table


class _Row(dict):
    def __getitem__(self, key):
        return dict.__getitem__(self, key)


class _Result:
    def __init__(self, rows):
        self._rows = rows

    def collect(self):
        return self._rows


class _Reader:
    def __init__(self, calls, bounds):
        self.calls, self.bounds = calls, bounds

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions, props=properties))
        if table.startswith("(SELECT MIN("):
            return _Result([_Row(lo=self.bounds[0], hi=self.bounds[1])])
        return "frame"


class _Session:
    def __init__(self, bounds=(10, 5000)):
        self.calls = []
        self.read = _Reader(self.calls, bounds)


def test_whole_table_is_one_read():
    s = _Session()
    assert read_jdbc_table(s, "jdbc:x://h/db", "immigration_fact") == "frame"
    assert len(s.calls) == 1 and s.calls[0]["column"] is None
    assert s.calls[0]["props"]["fetchsize"] == "10000"


def test_range_split_takes_bounds_from_the_table():
    s = _Session(bounds=(10, 5000))
    read_jdbc_table(s, "jdbc:x://h/db", "immigration_fact", {"user": "u"}, partition_column="id", num_partitions=16)
    bounds_query, read = s.calls
    assert "MIN(id)" in bounds_query["table"] and "immigration_fact" in bounds_query["table"]
    assert (read["column"], read["lower"], read["upper"], read["parts"]) == ("id", 10, 5000, 16)
    assert read["props"]["user"] == "u"


def test_given_bounds_skip_the_bounds_query_and_stay_ordered():
    s = _Session()
    read_jdbc_table(s, "jdbc:x://h/db", "t", partition_column="id", lower_bound=7, upper_bound=7)
    (read,) = s.calls
    assert read["lower"] == 7 and read["upper"] == 8
