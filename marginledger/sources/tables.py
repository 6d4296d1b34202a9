"""Scans of the raw source tables with their declared schemas.

Parquet is the default layout (one table per ``<base>/<name>.parquet`` path); a warehouse reachable over JDBC is
read by :func:`read_warehouse_table` with the same schema contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marginledger.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference, column pruning and pushdown by Catalyst)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 1,
    query_timeout_s: int = 1800,
    fetch_size: int = 5000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source view from a relational warehouse in parallel slices of ``partition_column``.

    The result is projected onto the declared schema of ``name`` so downstream code sees the same contract as
    with parquet.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("queryTimeout", str(query_timeout_s))
        .option("fetchsize", str(fetch_size))
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    schema = RAW_SCHEMAS[name]
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class SourceTables:
    """The raw inputs of one data set, scanned lazily from ``base_dir``.

    Individual tables can be replaced (``overrides``), for example by streaming inputs or hand-made frames in tests.
    """

    spark: SparkSession
    base_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base_dir is None:
            raise KeyError(f"no table {name!r}: no base folder and no override")
        return read_table(self.spark, self.base_dir, name)

    def with_tables(self, **frames: DataFrame) -> "SourceTables":
        merged = dict(self.overrides)
        merged.update(frames)
        return SourceTables(self.spark, self.base_dir, merged)

    loonregels = property(lambda self: self.table("loonregels"))
    arbeidstijd = property(lambda self: self.table("arbeidstijd"))
    arbeidstijdtypes = property(lambda self: self.table("arbeidstijdtypes"))
    contracten = property(lambda self: self.table("contracten"))
    personen = property(lambda self: self.table("personen"))
    facturen = property(lambda self: self.table("facturen"))
    te_factureren = property(lambda self: self.table("te_factureren"))
    klant = property(lambda self: self.table("klant"))
    historiek_regels = property(lambda self: self.table("historiek_regels"))
    uren_extern = property(lambda self: self.table("uren_extern"))
    sektie_map = property(lambda self: self.table("sektie_map"))
    klant_beslissingen = property(lambda self: self.table("klant_beslissingen"))
