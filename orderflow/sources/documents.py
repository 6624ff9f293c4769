"""Customer and order documents as JSON Lines: one document per line, many per file.

Writing many documents per file keeps the file count proportional to the task
count rather than the record count; the landing loaders accept either layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_DOCUMENT_SCHEMA = (
    "signup_id bigint, id string, created_time string, full_name string, salulation string, first_name string, "
    "last_name string, full_address string, street_number bigint, street_name string, city string, "
    "postcode string, state string"
)
ORDER_DOCUMENT_SCHEMA = (
    "order_ref string, id string, created_at string, customer_id string, "
    "order_products map<string,double>, order_quantity map<string,int>"
)


def write_documents(docs: DataFrame, out_dir: str) -> None:
    """Write documents as JSON Lines with null fields written as null and maps as nested objects."""
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").json(out_dir)


def read_customer_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_DOCUMENT_SCHEMA).json(path)


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_DOCUMENT_SCHEMA).json(path)
