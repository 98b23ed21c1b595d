"""Column names, aliases and table schemas for the readmission study.

Operators are domain-agnostic; jobs configure them with the values in this module.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardcast.operators.columns import Alias

ENCOUNTER_ID = "encounter_id"
PATIENT_ID = "patient_nbr"
SOURCE_ROW_NUMBER = "row_no"
OUTCOME = "readmitted"

# The outcome value that means "readmitted within 30 days".
POSITIVE_OUTCOME = "<30"

# Placeholders that hospitals use for missing values in string columns.
NULL_PLACEHOLDERS = ("?", "None")

# The HbA1c test column: its name in tables, its name in header reports, and its known aliases.
A1C = "a1cresult"
A1C_HEADER = "A1Cresult"
COLUMN_ALIASES = (
    Alias(A1C, spellings=("a1c_result", "a1cresult"), last_resort="hba1c_result"),
)

# Integer codes and counts for an encounter. The two codes are treated as numeric features.
INTEGER_FEATURES = (
    "admission_type_id",
    "discharge_disposition_id",
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)

# The 16 model features in feature vector order, and their categorical and numeric subsets.
FEATURES = (
    "race",
    "gender",
    "age_numeric",
    *INTEGER_FEATURES,
    A1C,
    "insulin",
    "change",
)
CATEGORICAL_FEATURES = ("race", "gender", A1C, "insulin", "change")
NUMERIC_FEATURES = ("age_numeric", *INTEGER_FEATURES)

# String columns used in exploratory analysis but not in the model.
DIAGNOSES = ("diag_1", "diag_2", "diag_3")
MEDICATIONS = ("metformin", "glipizide", "acarbose")

# The columns in the correlation matrix, and the number of bins in each histogram.
CORRELATION_COLUMNS = (
    "age_numeric",
    "time_in_hospital",
    "num_lab_procedures",
    "num_medications",
    "number_inpatient",
    "number_emergency",
    "number_diagnoses",
    OUTCOME,
)
HISTOGRAM_BINS = {"age_numeric": 10, "time_in_hospital": 14}

# Number of features listed in a "top features" report.
TOP_FEATURES = 8


def _fields(data_type, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_ENCOUNTER_FIELDS = [
    *_fields(LongType(), ENCOUNTER_ID, PATIENT_ID),
    *_fields(StringType(), "race", "gender", "age"),
    *_fields(IntegerType(), *INTEGER_FEATURES),
    *_fields(StringType(), A1C, "insulin", "change"),
]
_DISCHARGED_AT = StructField("discharged_at", TimestampNTZType())

ENCOUNTER_SCHEMA = StructType(
    [
        *_ENCOUNTER_FIELDS,
        *_fields(StringType(), OUTCOME, *DIAGNOSES, *MEDICATIONS, "remarks"),
        _DISCHARGED_AT,
    ]
)
NEW_ENCOUNTER_SCHEMA = StructType([*_ENCOUNTER_FIELDS, _DISCHARGED_AT])
EXPORTED_ENCOUNTER_SCHEMA = StructType(
    [*_ENCOUNTER_FIELDS, *_fields(StringType(), OUTCOME, "diag_1", "remarks")]
)
EXPORT_LINE_SCHEMA = StructType(
    [
        *_fields(LongType(), "line_id", "source_id"),
        StructField("line_text", StringType()),
    ]
)
RISK_SCORE_SCHEMA = StructType(
    [
        StructField(ENCOUNTER_ID, LongType()),
        StructField("model", StringType()),
        *_fields(IntegerType(), "fold", "label"),
        StructField("score", DoubleType()),
        StructField("scored_at", TimestampNTZType()),
    ]
)
