import json
from datetime import datetime

from pyspark.sql.datasource import DataSource, DataSourceReader

from tests.building import collect_by_key
from turnout import schemas
from turnout.sources.inputs import Source


def test_reads_documents_using_store_field_names(spark, tmp_path):
    document = {
        "_id": "a",
        "StartTimeLocal": "2025-03-09T02:30:00",
        "HeadCount": 7,
        "Extra": [1],
    }
    (tmp_path / "schedule.json").write_text(json.dumps(document))
    sessions = Source("json", store_fields=True).read_schedule(spark, str(tmp_path))
    assert collect_by_key(sessions, "start_time_local", "head_count", "sub_for") == {
        "a": (datetime(2025, 3, 9, 2, 30), 7, None)
    }


def test_passes_table_name_and_options_to_connector(spark):
    class Echo(DataSource):
        """Fake database connector that returns its options and requested columns as a single row."""

        def reader(self, schema):
            row = (
                self.options["database"],
                self.options["collection"],
                ",".join(schema.names),
            )

            class Reader(DataSourceReader):
                def read(self, partition):
                    yield row

            return Reader()

    spark.dataSource.register(Echo)
    source = Source(
        "Echo", {"database": "gym"}, located_by="collection", store_fields=True
    )
    rules = source.read(spark, "rules", schemas.CLEANING_RULES)
    assert rules.collect()[0].asDict() == {
        "rule_id": "gym",
        "category": "rules",
        "rule_key": "_id,category,key",
    }


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" * (number % 4) for number in range(300)]
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]) + "\n")
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines_by_number = collect_by_key(
            Source("text").read_lines(spark, str(tmp_path)), "line_text", key="line_no"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines_by_number == dict(enumerate(lines, 1))
