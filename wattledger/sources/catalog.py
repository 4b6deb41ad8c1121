"""Register external tables in the Spark catalog and keep their metadata in sync with storage.

The tables are external, so these operations never modify data files.
"""

from __future__ import annotations

import json
import logging
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from wattledger.functions.parsing import quoted, unescape_path
from wattledger.schemas import TableSpec
from wattledger.session import materialize
from wattledger.sources.listing import list_files
from wattledger.storage import SharedPath

log = logging.getLogger(__name__)

FORMAT_PROPERTY = "classification"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITIONS_PER_STATEMENT = 1_000


def table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, folder: SharedPath) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_quote_sql_string(folder.uri)}"
    )


def declare_table(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    folder: SharedPath,
    discover: bool = True,
) -> str:
    """Register an external table, recover its partitions if `discover` is set, and return its qualified name.

    An existing table keeps its definition; only new partitions are added.
    """
    name = table_name(database, spec.name)
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({spec.schema.toDDL()}) USING {quoted(spec.format)}"
    ]
    if spec.options:
        pairs = (
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in spec.options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(pairs)})")
    if spec.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})")
    clauses.append(
        f"COMMENT {_quote_sql_string(spec.comment)} LOCATION {_quote_sql_string(folder.uri)}"
    )
    clauses.append(
        f"TBLPROPERTIES ({_quote_sql_string(FORMAT_PROPERTY)} = {_quote_sql_string(spec.format)})"
    )
    folder.make_folder()
    spark.sql(" ".join(clauses))
    if spec.partition_by and discover:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def describe_table(spark: SparkSession, name: str) -> tuple[TableSpec, SharedPath]:
    """Return a table's spec and location from the catalog."""
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    spec = TableSpec(
        name=details["table_name"],
        schema=spark.table(name).schema,
        partition_by=tuple(details.get("partition_columns", ())),
        format=details["provider"].lower(),
        comment=details.get("comment", ""),
        options=details.get("storage_properties", {}),
    )
    return spec, SharedPath(spark, details["location"])


def list_partitions(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partitions as sorted `key=value` paths."""
    return sorted(row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect())


def partition_value(folder_name: str) -> str:
    """Return the string value of a `key=value` folder name, or `NULL_PARTITION` for the null partition."""
    return unquote(folder_name.partition("=")[2])


def parse_partition_value(folder_name: Column) -> Column:
    """Extract the partition value, as a nullable string, from a column of `key=value` folder names."""
    return nullif(
        unescape_path(regexp_replace(folder_name, r"\A[^=]*=", "")), lit(NULL_PARTITION)
    )


def _build_partition_clause(partition: str) -> str:
    def format_assignment(folder_name: str) -> str:
        key = unquote(folder_name.partition("=")[0])
        value = partition_value(folder_name)
        return f"{quoted(key)} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}"

    return f"PARTITION ({', '.join(map(format_assignment, partition.split('/')))})"


def _add_partitions_in_batches(
    spark: SparkSession, name: str, clauses: Iterable[str]
) -> None:
    clauses = iter(clauses)
    while batch := " ".join(islice(clauses, _PARTITIONS_PER_STATEMENT)):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {batch}")
    spark.catalog.refreshTable(name)


def add_partitions(spark: SparkSession, name: str, partitions: Iterable[str]) -> None:
    """Register the given `key=value` partitions if missing, without running partition discovery."""
    _add_partitions_in_batches(spark, name, map(_build_partition_clause, partitions))


def relocate_table(spark: SparkSession, name: str, folder: SharedPath) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(folder.uri)}")
    spark.catalog.refreshTable(name)


def relocate_partitions(
    spark: SparkSession, name: str, folders: Mapping[str, SharedPath | None]
) -> None:
    """Set partition locations, adding missing partitions. A location of None drops the partition from the catalog."""
    existing_partitions = set(list_partitions(spark, name))
    add_clauses = []
    for partition, folder in folders.items():
        clause = _build_partition_clause(partition)
        if folder is None:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clause}")
        elif partition in existing_partitions:
            spark.sql(
                f"ALTER TABLE {name} {clause} SET LOCATION {_quote_sql_string(folder.uri)}"
            )
        else:
            add_clauses.append(f"{clause} LOCATION {_quote_sql_string(folder.uri)}")
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    spark.catalog.refreshTable(name)


def _parse_partition_paths(
    paths_df: DataFrame, spec: TableSpec, name: str
) -> DataFrame:
    """Parse a single column of paths into distinct partition `values`, each with a folder path in column `name`.

    Values are normalized because writers format the same value differently. `values` is null for paths
    that do not match the table's partition keys and types.
    """
    folders = F.slice(split(paths_df.columns[0], "/"), 1, len(spec.partition_by))
    values, checks = [], []
    for depth, field in enumerate(spec.folder_schema):
        folder = get("folders", depth)
        raw_value = parse_partition_value(folder)
        values.append(raw_value.try_cast(field.dataType).cast("string"))
        is_valid_value = folder.rlike("=.") & (
            raw_value.isNull() | values[-1].isNotNull()
        )
        checks.append(
            unescape_path(folder).startswith(f"{field.name}=") & is_valid_value
        )
    df = paths_df.select(folders.alias("folders"))
    partition = when(reduce(operator.and_, checks), array(*values))
    return df.groupBy(partition.alias("values")).agg(
        F.min(array_join("folders", "/")).alias(name)
    )


def add_partitions_from_files(
    spark: SparkSession, name: str, files: DataFrame
) -> DataFrame:
    """Register the partitions in a `list_files` result for the table folder. Return all as `(partition, status)`.

    The status is 'new', 'kept' or 'vanished' (registered in the catalog but absent from `files`).
    The listing is joined against the catalog, and only new partitions are registered, in batches.
    """
    spec, folder = describe_table(spark, name)
    registered_df = _parse_partition_paths(
        spark.sql(f"SHOW PARTITIONS {name}"), spec, "known"
    )
    joined_df = _parse_partition_paths(files.select("file"), spec, "found").join(
        registered_df, "values", "full"
    )
    status = (
        when(isnull("known"), "new").when(isnull("found"), "vanished").otherwise("kept")
    )
    status = when(col("values").isNotNull(), status).alias("status")
    status_df = materialize(
        joined_df.select(coalesce("found", "known").alias("partition"), status)
    )
    for row in status_df.filter("status IS NULL").collect():
        log.warning(
            "%s: files such as those at %s fit no partition and are not read",
            name,
            row.partition,
        )
    paths = (
        row.partition for row in status_df.filter("status = 'new'").toLocalIterator()
    )
    clauses = (
        f"{_build_partition_clause(path)} LOCATION {_quote_sql_string(f'{folder.uri}/{path}')}"
        for path in paths
    )
    _add_partitions_in_batches(spark, name, clauses)
    return status_df.dropna()


def sync_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Run `add_partitions_from_files` on a distributed listing of all the table's files.

    Partitions whose files are missing are logged and kept in the catalog.
    """
    status_df = add_partitions_from_files(
        spark, name, list_files(describe_table(spark, name)[1])
    )
    for row in status_df.filter("status = 'vanished'").toLocalIterator():
        log.warning(
            "%s: the files of partition %s are gone; its entry is kept",
            name,
            row.partition,
        )
    return status_df


def widen_table(
    spark: SparkSession, database: str, table: str, file_schema: StructType
) -> None:
    """Evolve a table's schema by adding fields or widening types. The change applies to all partitions."""
    name = table_name(database, table)
    # SQL cannot add a nested struct field or add a column to an XML table. The catalog API does it in
    # one step, so the table stays registered throughout.
    session_state = spark._jsparkSession.sessionState()
    java_schema = spark._jsparkSession.parseDataType(file_schema.json())
    session_state.catalog().alterTableDataSchema(
        session_state.sqlParser().parseTableIdentifier(name), java_schema
    )
    spark.catalog.refreshTable(name)
