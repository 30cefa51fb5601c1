"""Declared schemas of the farm record tables.

Readers enforce these at scan time instead of inferring types, so an extract whose column
types drift fails loudly at the edge rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from a ``name type, name type`` column list (all columns nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DDL = {
    # milking system
    "milk_day": "MdpId bigint, customer_id string, MdpAniId bigint, MdpProductionDate date, "
                "MdpDayProduction double, MdpDayProductionMAvg double, MdpMilkings int, "
                "MdpFatPercentage double, MdpProteinPercentage double",
    "animal": "AniId bigint, customer_id string, AniLifeNumber string, AniActive boolean, AniGenId int, "
              "AniBirthday date, AniMotherLifeNumber string, AniKeep boolean",
    "lactation": "LacId bigint, LacAniId bigint, LacNumber int, LacDryOffDate date, LacCalvingDate date, "
                 "LacColostrumDate date, LacRemarks string",
    "insemination": "InsId bigint, InsSirId bigint, InsNumber int, InsRemarks string, InsDate date, InsLacId bigint",
    "pregnancy": "PreLacId bigint, PreDate date, PreInsId bigint, PreRemark string",
    "disease": "DisId bigint, DisDcaId int, DisName string, DisCurePeriod int, DisDescription string",
    "diagnosis": "DiaId bigint, DiaDisId bigint, DiaAniId bigint, DiaDate date, DiaRemarks string, "
                 "DiaWithMilk timestamp_ntz, DiaWithMeat timestamp_ntz",
    # national registry and accounting
    "animals_history": "animal string, category string, customer_id string, date date, entry_code string, "
                       "entry_date date, exit_code string, exit_date date, month int, year int",
    "animals": "national_number string, created_at timestamp_ntz, customer_id string, birth_date date, "
               "country_code string, race string, mother string",
    "animals_slaughter": "national_number string, date date, weight double, created_at timestamp_ntz, "
                         "customer_id string, selling_price double, classification string, category string",
    "second_system_lactations": "national_number string, customer_id string, lactation_start_date date, "
                                "lactation_number int, lactation_status string, "
                                "lactation_total_milk_production_kg double, lactation_duration int",
    "gl_entries": "journal string, identifier string, date date, counterpart string, label string, number string, "
                  "quantity double, unit_price double, debit double, credit double, balance double, "
                  "gl_account_number string, customer_id string, balance_num string, start_fiscal_year date, "
                  "end_fiscal_year date, document_id string, invoice_id string",
}

SCHEMAS: dict[str, T.StructType] = {name: _schema(ddl) for name, ddl in DDL.items()}

# Primary keys the audits check (table -> key columns), as the source systems define them.
NATURAL_KEYS = {
    "milk_day": ["MdpId"],
    "animal": ["AniId"],
    "lactation": ["LacId"],
    "insemination": ["InsId"],
    "disease": ["DisId"],
    "diagnosis": ["DiaId"],
}
