"""Declared schemas of the tables that the library reads and publishes."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
PACKED_VECTOR = BinaryType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema with the fields of ``bases`` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema containing only the named fields, all nullable."""
    return build_schema(**{name: schema[name].dataType for name in names})


SESSION_DOCUMENT = build_schema(
    session_id=STRING,
    start_time_local=TIMESTAMP_NTZ,
    end_time_local=TIMESTAMP_NTZ,
    start_hour=INT,
    weekday_name=STRING,
    branch_id=LONG,
    classroom=STRING,
    class_name=STRING,
    class_type=STRING,
    instructor=STRING,
    class_description=STRING,
    head_count=DOUBLE,
    canceled=BOOLEAN,
    deleted=BOOLEAN,
    sub_for=STRING,
)
SCHEDULE = build_schema(SESSION_DOCUMENT, entered_on=STRING)
UPDATE_VERSION = build_schema(saved_at=TIMESTAMP_NTZ, update_id=LONG)
SESSION_UPDATES = build_schema(SCHEDULE, UPDATE_VERSION)
POPUP_SESSIONS = build_schema(SCHEDULE, booking_id=LONG)
DOCUMENT_LINES = build_schema(line_no=LONG, line_text=STRING)

PREPARED = build_schema(
    select_fields(
        SCHEDULE,
        [
            "session_id",
            "branch_id",
            "classroom",
            "class_name",
            "class_type",
            "instructor",
            "head_count",
        ],
    ),
    model_month=STRING,
    week_key=STRING,
    report_month=STRING,
    hour_group=STRING,
    weekday_group=STRING,
    slot=STRING,
    room=STRING,
)

CATALOG = build_schema(class_name=STRING, cal_performance=BOOLEAN)
CLEANING_RULES = build_schema(rule_id=STRING, category=STRING, rule_key=STRING)
HOLIDAYS = build_schema(holiday_date=DATE)

REPORT_KEYS = build_schema(
    report_type=STRING,
    branch_id=LONG,
    branch_name=STRING,
    report_month=STRING,
    week_key=STRING,
    slot=STRING,
    class_name=STRING,
    class_type=STRING,
    instructor=STRING,
)
REPORT_MEASURES = build_schema(
    median_attendance=DOUBLE,
    mar=DOUBLE,
    mar_p05=DOUBLE,
    mar_p95=DOUBLE,
    mar_range=DOUBLE,
    num_classes=LONG,
    total_attendance=DOUBLE,
)
REPORT = build_schema(REPORT_KEYS, REPORT_MEASURES)
STORED_REPORT = build_schema(REPORT, report_id=STRING)
SINGLE_FIT_REPORT = build_schema(
    REPORT_KEYS,
    median_attendance=DOUBLE,
    mar=DOUBLE,
    mar_mean=DOUBLE,
    mar_range=DOUBLE,
    num_classes=LONG,
    total_attendance=DOUBLE,
    refitted=BOOLEAN,
)
