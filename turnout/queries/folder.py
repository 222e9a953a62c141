"""Table readers for a data folder and the default run settings used by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turnout import schemas
from turnout.operators.cleaning import ControlTables
from turnout.plans.modelling import (
    ModelInput,
    select_model_input,
    materialize_prepared_sessions,
)
from turnout.plans.report_job import Locations
from turnout.scale.workspace import make_unique_path
from turnout.settings import RunSettings, RunWindow
from turnout.sources.inputs import Source
from turnout.sources.streams import replay_table
from turnout.sources.tables import read_table

DEFAULT_RUN_SETTINGS = RunSettings(RunWindow("20250216", weeks=14))

TABLE_SCHEMAS = {
    "class_sessions": schemas.SCHEDULE,
    "session_updates": schemas.SESSION_UPDATES,
    "schedule_documents": schemas.DOCUMENT_LINES,
    "store_export": schemas.DOCUMENT_LINES,
    "popup_sessions": schemas.POPUP_SESSIONS,
    "class_catalog": schemas.CATALOG,
    "cleaning_rules": schemas.CLEANING_RULES,
    "holiday_calendar": schemas.HOLIDAYS,
    "stored_report": schemas.STORED_REPORT,
}


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name), TABLE_SCHEMAS[table_name])

    def replay(self, table_name: str) -> DataFrame:
        """Replay a table as a stream of micro-batches."""
        return replay_table(
            self.spark,
            self.path(table_name),
            TABLE_SCHEMAS[table_name],
            make_unique_path(self.spark, "arrivals"),
        )

    def schedule(self) -> DataFrame:
        """Read the sessions with the same reader as the report job."""
        return Source().read_schedule(self.spark, self.path("class_sessions"))

    def export_lines(self, table_name: str = "schedule_documents") -> DataFrame:
        return Source().read_lines(self.spark, self.path(table_name))

    def controls(self) -> ControlTables:
        return ControlTables(
            self.read("class_catalog"),
            self.read("cleaning_rules"),
            self.read("holiday_calendar"),
        )

    def prepared(self, settings: RunSettings) -> DataFrame:
        return materialize_prepared_sessions(self.schedule(), self.controls(), settings)

    def model_input(self, settings: RunSettings) -> ModelInput:
        return select_model_input(self.schedule(), self.controls(), settings)

    def locations(self) -> Locations:
        """Return this folder's input paths and a unique output path."""
        return Locations(
            schedule=self.path("class_sessions"),
            catalog=self.path("class_catalog"),
            rules=self.path("cleaning_rules"),
            holidays=self.path("holiday_calendar"),
            output=make_unique_path(self.spark, "output"),
        )


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a data folder."""
    return DataFolder(spark, folder).read(table_name)


def modelled(spark: SparkSession, folder: str, settings: RunSettings) -> DataFrame:
    """Load the sessions used as a run's model input from a data folder."""
    return DataFolder(spark, folder).model_input(settings).sessions
