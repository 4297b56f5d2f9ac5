"""Range splitting of parallel database reads (no database is needed for these)."""

from tickboard.sources.jdbc import TABLE_SPLIT_COLUMNS, range_partition_options


def test_range_split_covers_the_bounds_with_the_asked_partitions():
    opts = range_partition_options(1709769600000, 1710201600000, "event_time", 64)
    assert opts == {
        "partitionColumn": "event_time",
        "lowerBound": "1709769600000",
        "upperBound": "1710201600000",
        "numPartitions": "64",
    }


def test_a_narrow_range_gets_one_partition_per_value():
    assert range_partition_options(5, 7, "id", 64)["numPartitions"] == "3"
    assert range_partition_options(5, 5, "id", 64)["numPartitions"] == "1"


def test_the_widest_ids_do_not_overflow_the_bounds():
    opts = range_partition_options(-(2**63), 2**63 - 1, "event_id", 200)
    assert opts["lowerBound"] == str(-(2**63)) and opts["upperBound"] == str(2**63 - 1)
    assert opts["numPartitions"] == "200"


def test_every_store_table_has_a_split_column():
    assert set(TABLE_SPLIT_COLUMNS) == {"rate_event", "comparable_rate", "display_rate"}
