"""Landing jobs: conform extracts to their declared schemas, quarantine rows that do not
fit, and write typed tables partitioned by farm.

Writes use dynamic partition overwrite: a run replaces exactly the farm partitions it
produces, so rerunning after an interrupted run, or landing the same input twice, leaves
the same stored table. Before writing, Spark brings the rows of a farm together and splits a
large farm over several tasks, so small farms get one file and no task holds too much. Landed
tables are read with a declared schema: a farm named 007 must not come back as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.functions.expr import clean_id
from herdspark.operators.persist import write_partitioned
from herdspark.sources.readers import FarmTables
from herdspark.sources.schemas import SCHEMAS

FARM_COLUMN = "customer_id"

LANDED_MILK = T.StructType([*SCHEMAS["milk_day"].fields, T.StructField("AniLifeNumber", T.StringType()),
                            T.StructField("AniBirthday", T.DateType())])
LANDED_HISTORY = T.StructType([T.StructField("national_number", T.StringType()),
                               *[f for f in SCHEMAS["animals_history"].fields if f.name != "animal"]])


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Cast every column of ``df`` to its declared type.

    Returns (good, quarantine): a row whose non-null value does not convert (a date that
    does not parse, text in a number column) goes to quarantine with the names of the
    failing columns in ``_bad_columns``; good rows carry the declared types.
    """
    casts, failed = {}, []
    for field in schema.fields:
        if field.name not in df.columns:
            casts[field.name] = F.lit(None).cast(field.dataType)
            continue
        src = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DateType) and dict(df.dtypes)[field.name] == "string":
            conv = F.coalesce(F.try_to_date(src, "yyyy-MM-dd"), F.try_to_date(src, "M/d/yy"))
        else:
            conv = src.try_cast(field.dataType)
        casts[field.name] = conv
        failed.append(F.when(src.isNotNull() & conv.isNull(), F.lit(field.name)))
    checked = df.withColumn("_bad_columns", F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed
                            else F.array().cast("array<string>"))
    good = checked.where(F.size("_bad_columns") == 0).select(*[casts[f.name].alias(f.name) for f in schema.fields])
    bad = checked.where(F.size("_bad_columns") > 0)
    return good, bad


def land(df: DataFrame, out_dir: str, name: str, partition_by=(FARM_COLUMN,)) -> str:
    """Write one landed table below ``out_dir`` and return its path."""
    path = f"{out_dir.rstrip('/')}/{name}"
    write_partitioned(df.hint("rebalance", *partition_by), path, list(partition_by), mode="overwrite")
    return path


def milk_with_animal(t: FarmTables) -> DataFrame:
    """Every daily milk row with the life number and birthday of its animal (as stored)."""
    ani = t.animal.select(F.col("AniId").alias("_aid"), "AniLifeNumber", "AniBirthday")
    m = t.milk_day
    # rows without an animal id skip the join: NULL keys would all hash to one partition
    keyed = m.where(F.col("MdpAniId").isNotNull())
    joined = keyed.join(ani, keyed["MdpAniId"] == ani["_aid"], "left").select(*m.columns, "AniLifeNumber", "AniBirthday")
    unkeyed = m.where(F.col("MdpAniId").isNull()).select(
        *m.columns, F.lit(None).cast("string").alias("AniLifeNumber"), F.lit(None).cast("date").alias("AniBirthday"))
    return joined.unionByName(unkeyed)


def land_farm_tables(spark: SparkSession, root: str, out_dir: str, customer_id: str | None = None) -> dict[str, str]:
    """Land the milking system's tables of one farm (or all farms) as typed, farm-partitioned
    tables: milk joined to the animal register, lactation with its animal, insemination with
    its lactation and animal, and diseases with their diagnoses and animals (diseases never
    diagnosed are kept, without a farm). Returns name -> path."""
    t = FarmTables(spark, root)

    def scoped(df: DataFrame) -> DataFrame:
        return df if customer_id is None else df.where(F.col(FARM_COLUMN) == customer_id)

    ani = scoped(t.animal)
    lac = t.lactation.join(ani.select("AniId", "AniLifeNumber", "AniBirthday", FARM_COLUMN),
                           F.col("LacAniId") == F.col("AniId"))
    ins = t.insemination.join(lac.select("LacId", "LacAniId", "LacNumber", "LacCalvingDate", "AniLifeNumber", FARM_COLUMN),
                              F.col("InsLacId") == F.col("LacId"))
    dia = (t.disease.join(t.diagnosis, F.col("DiaDisId") == F.col("DisId"), "full")
           .join(t.animal.select(F.col("AniId").alias("_aid"), "AniLifeNumber", FARM_COLUMN),
                 F.col("DiaAniId") == F.col("_aid"), "left")
           .drop("_aid"))
    if customer_id is not None:
        dia = dia.where((F.col(FARM_COLUMN) == customer_id) | F.col("DiaId").isNull())
    milk = milk_with_animal(t)
    milk = scoped(milk)
    return {
        "milk_day": land(milk, out_dir, "milk_day"),
        "lactation": land(lac.drop("AniId"), out_dir, "lactation"),
        "insemination": land(ins, out_dir, "insemination"),
        "diagnosis": land(dia, out_dir, "diagnosis"),
    }


REGISTRY_TABLES = ["animals", "animals_slaughter", "gl_entries", "second_system_lactations"]


def land_registry(spark: SparkSession, root: str, out_dir: str, customer_id: str) -> dict[str, str]:
    """Land the registry, slaughter, ledger and second-system extracts of one farm with the
    declared schemas and the tenant filter; rows that do not conform go to a quarantine
    table per source. Returns name -> path (the history is landed as ``animals_history``)."""
    paths = {}
    for name in ["animals_history", *REGISTRY_TABLES]:
        raw = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
        good, bad = conform(raw, SCHEMAS[name])
        good = good.where(F.col(FARM_COLUMN) == customer_id)
        if name == "animals_history":
            good = registry_history(good)
        paths[name] = land(good, out_dir, name)
        bad = bad.withColumn(FARM_COLUMN, F.col(FARM_COLUMN).cast("string")).where(F.col(FARM_COLUMN) == customer_id)
        paths[f"{name}_quarantine"] = land(bad, out_dir, f"quarantine/{name}")
    return paths


def registry_history(history: DataFrame) -> DataFrame:
    """Registry history rows once each, the animal number trimmed and space-free as
    ``national_number``."""
    h = history.distinct()
    return h.select(clean_id(F.trim("animal")).alias("national_number"),
                    *[c for c in h.columns if c != "animal"])


# Reference SQL (DuckDB) of the landed results.
FARM_TABLES_INGEST_SQL = """
SELECT m.MdpId, m.customer_id, m.MdpAniId, m.MdpProductionDate, m.MdpDayProduction, m.MdpDayProductionMAvg, m.MdpMilkings,
       m.MdpFatPercentage, m.MdpProteinPercentage, a.AniLifeNumber, a.AniBirthday
FROM milk_day m LEFT JOIN animal a ON a.AniId = m.MdpAniId
"""

REGISTRY_INGEST_SQL = """
SELECT regexp_replace(trim(animal), '\\s', '', 'g') AS national_number, category, customer_id, date, entry_code, entry_date,
       exit_code, exit_date, month, year
FROM (SELECT DISTINCT * FROM animals_history WHERE customer_id = {farm})
"""
