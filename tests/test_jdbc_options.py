"""Writer options for replacing a table in an external database (no database is contacted)."""

from kobo.sources.jdbc import write_options


def test_overwrite_replaces_schema_and_batches_writes():
    opts = write_options("raw.raw_distributors", {"user": "loader"}, batch_size=500, partitions=4)
    assert opts == {"dbtable": "raw.raw_distributors", "batchsize": "500", "truncate": "false",
                    "numPartitions": "4", "user": "loader"}
