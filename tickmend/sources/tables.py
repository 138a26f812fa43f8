"""Input tables, each stored as `<name>.parquet` (a file or a directory) under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickmend.session import path_exists
from tickmend.sources.raw_trees import read_landing_folder, read_log_folder

SCHEMAS = {
    "event_schedule": """
        event_id bigint, feed_day date, num_session bigint, num_event int, start_time timestamp_ntz,
        offset_ms bigint, online_only boolean, observation_type string, event_status string, category_code int,
        location_name string, weather string, operations array<string>""",
    "roster_entries": """
        entity_id bigint, event_id bigint, num_service int, statut string, subject_name string,
        operator_name string, supervisor_name string, owner_name string, organization_name string,
        margin_text string, form_text string, result_order int, metric_a_return_rate double,
        metric_a_time timestamp_ntz, metric_b_time timestamp_ntz""",
    "payouts": """
        payout_id bigint, event_id bigint, typeoperation string, operation_family string, base_stake bigint,
        payout_label string, combinaison array<string>, payout_rate double, collected_at timestamp_ntz""",
    "amount_ticks": """
        event_id bigint, feed_day date, typeoperation string, combinaison array<int>, update_time timestamp_ntz,
        collected_at timestamp_ntz, amount bigint, pool_total bigint""",
    "rate_ticks": """
        event_id bigint, feed_day date, num_service int, update_time timestamp_ntz, collected_at timestamp_ntz,
        return_rate double, pool_total bigint""",
    "flag_polls": "event_id bigint, polled_at timestamp_ntz, available_flag boolean",
    "live_polls": """
        poll_id bigint, event_id bigint, feed string, polled_at timestamp_ntz, landed_at timestamp_ntz,
        payload string""",
    "landing_files": """
        file_id bigint, collector string, feed string, feed_day date, file_name string,
        modified_at timestamp_ntz, body string""",
    "dimension_rows": "dim_id bigint, dim_name string, natural_key string, first_day date",
    "log_lines": "line_id bigint, log_day date, log_stage string, line_text string",
    "poll_phases": "phase_no bigint, offset_s int, repetition_s double",
}

# Tables that fall back to raw files when there is no Parquet data, mapped to their subdirectory and reader.
_RAW_FOLDER_READERS = {
    "landing_files": ("landing", read_landing_folder),
    "log_lines": ("logs", read_log_folder),
}


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in a data directory by name: `InputTables(spark, folder)["event_schedule"]`."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if name in _RAW_FOLDER_READERS and not path_exists(self.spark, path):
            subfolder, reader = _RAW_FOLDER_READERS[name]
            return reader(self.spark, f"{self.folder}/{subfolder}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that processes each file once, as it arrives."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the path matches a single file as well as a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run a SQL query with `{table}` placeholders and `:name` parameters.

        For example: `inputs.sql("SELECT * FROM {payouts} WHERE event_id = :event", event=7)`.
        """
        tables = {name: self[name] for name in SCHEMAS if f"{{{name}}}" in text}
        return self.spark.sql(text, args=parameters, **tables)
