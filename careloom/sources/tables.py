"""Input table schemas and readers. Explicit schemas avoid schema inference and also support streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from careloom.functions.json_values import allow_duplicate_keys
from careloom.sources.storage import count_row_groups, join_path

SCHEMAS = {
    "cust_service_data": """
        interaction_id bigint, customer_id string, name string, date_time timestamp_ntz,
        issue_category string, issue_description string,
        purchased_on date, price decimal(12,2), defective boolean""",
    "policies": """
        policy_id bigint, policy string, policy_details string, last_updated date,
        window_days int, defective_window_days int,
        fee_flat decimal(12,2), fee_pct decimal(5,2), max_returns int""",
    "support_tickets": """
        ticket_id string, customer_id string, subscription_id string, category string, priority string,
        status string, created_at timestamp_ntz, agent_id string, resolved_at timestamp_ntz,
        description string, resolution string""",
    "knowledge_base": """
        article_id string, article_type string, category string, subcategory string, title string,
        tags string, last_updated timestamp_ntz, body string, embedding array<float>""",
    "data_files": "path string, modified_at timestamp_ntz, content binary",
    "endpoint_logs": """
        call_id bigint, called_at timestamp_ntz, endpoint string, input_sha256 string, shape string,
        http_status int, body string""",
    "support_requests": """
        request_id bigint, asked_at timestamp_ntz, name string, question string, embedding array<float>""",
    "traces": """
        trace_id bigint, ts timestamp_ntz, user_id bigint, app_version string, question string, prompt string,
        retrieved array<struct<doc_id: string, score: double, text: string>>, answer string,
        spans array<struct<step: string, duration_ms: int>>, latency_ms int, tokens int, error string""",
    "trace_feedback": """
        feedback_id bigint, trace_id bigint, reviewer_id bigint, reviewer_role string, label string,
        note string, created_at timestamp_ntz""",
    "eval_records": """
        record_id bigint, dataset string, version int, inputs string, expectations string,
        guidelines array<struct<kind: string, phrase: string>>, tags array<string>,
        updated_at timestamp_ntz""",
    "term_rules": "rule_id bigint, rule_set string, term string, label string, weight int",
    "prompt_templates": "template_id bigint, prompt_name string, version int, template string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# The subset of ``traces`` columns needed for load and latency metrics.
TRACE_METRICS_SCHEMA = """
    trace_id bigint, ts timestamp_ntz, user_id bigint, app_version string, latency_ms int, tokens int, error string"""

# Tables with at least this many row groups are never repartitioned, regardless of cluster size.
MAX_INPUT_PARTITIONS = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the Parquet table read from ``path``, if needed, for expensive per-row processing.

    Each row group is read by a single task, so a table with fewer row groups than cores (capped at
    ``MAX_INPUT_PARTITIONS``) is repartitioned to use them. Larger tables are not shuffled.
    """
    spark = df.sparkSession
    n_partitions = min(spark.sparkContext.defaultParallelism, MAX_INPUT_PARTITIONS)
    return (
        df.repartition(n_partitions)
        if count_row_groups(spark, path, up_to=n_partitions) < n_partitions
        else df
    )


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table, allowing duplicate JSON keys. Set ``spread`` to apply ``repartition_for_parallelism``."""
    allow_duplicate_keys(spark)
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def load_tables(
    spark: SparkSession, data_dir: str, *names: str, spread: bool = False
) -> list[DataFrame]:
    """Read each of the named input tables with ``load_table``."""
    return [load_table(spark, data_dir, name, spread) for name in names]


def stream_table(
    spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files that land in ``source_dir`` as a stream, regardless of their modification times."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(source_dir)


def listing_digest(listing_df: DataFrame) -> str:
    """Compute an order-independent digest of a file listing."""
    return "{}:{}".format(
        *listing_df.agg(count("*"), bit_xor(xxhash64(*listing_df.columns))).first()
    )


def tables_digest(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the tables' file paths, sizes and modification times to detect changes without reading the data."""
    files = spark.read.load(
        [table_path(data_dir, name) for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return listing_digest(files.drop("content"))
