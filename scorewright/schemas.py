"""Column names, types, constants and the fixed Gold schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Placeholder that the source system writes into days_employed for
# unemployed or retired applicants (about 1000 years).
EMPLOYMENT_SENTINEL = 365243

# days_employed values above this are implausible even after the
# placeholder is nulled.
RESIDUAL_OUTLIER_LIMIT = 300000

# Band labels in risk order, and their dimension keys.
BANDS = ("Low", "Medium", "High")

# Published cut-offs of the active (v2) score and the medians used to impute
# the two bureau scores on the original portfolio. They serve as frozen
# parameters for streaming and as defaults where no fit is wanted.
PUBLISHED_V2_CUTOFFS = (41.1140201463165, 54.7246625521851)
PUBLISHED_MEDIANS = {"ext_source_2": 0.565993666648865, "ext_source_3": 0.535276234149933}

# Source columns of an application row, with their types, in table order.
APPLICATION_FIELDS = [
    ("sk_id_curr", T.LongType()),
    ("target", T.IntegerType()),
    ("name_contract_type", T.StringType()),
    ("code_gender", T.StringType()),
    ("name_family_status", T.StringType()),
    ("name_education_type", T.StringType()),
    ("occupation_type", T.StringType()),
    ("cnt_children", T.IntegerType()),
    ("amt_income_total", T.DoubleType()),
    ("amt_credit", T.DoubleType()),
    ("amt_annuity", T.DoubleType()),
    ("days_birth", T.IntegerType()),
    ("days_employed", T.IntegerType()),
    ("ext_source_1", T.DoubleType()),
    ("ext_source_2", T.DoubleType()),
    ("ext_source_3", T.DoubleType()),
]
SOURCE_COLUMNS = [n for n, _ in APPLICATION_FIELDS]
LANDING_FIELDS = [
    ("seller_id", T.LongType()),
    ("application_ts", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
    ("source_file", T.StringType()),
]
APPLICATION_COLUMNS = SOURCE_COLUMNS + [n for n, _ in LANDING_FIELDS]
APPLICATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in APPLICATION_FIELDS + LANDING_FIELDS])

DOUBLE_SOURCE_COLUMNS = [n for n, t in APPLICATION_FIELDS if isinstance(t, T.DoubleType)]

# Fields that a correction carries (full new values).
CORRECTION_CARRIED = [
    "name_contract_type", "amt_income_total", "amt_credit", "amt_annuity",
    "days_employed", "ext_source_2", "ext_source_3",
]

# Silver layer: Bronze without ext_source_1 and source_file, plus features.
SILVER_COLUMNS = [c for c in SOURCE_COLUMNS if c != "ext_source_1"] + [
    "seller_id", "application_ts", "loaded_at",
    "is_employment_anomaly", "age_years", "employment_years",
    "debt_to_income_ratio", "credit_annuity_ratio",
]
SCORED_COLUMNS = SILVER_COLUMNS + ["risk_score", "risk_band"]

# Gold dimension attributes: (gold name, silver source, declared length).
CLIENT_ATTRIBUTES = [
    ("sk_id_curr", "sk_id_curr", None),
    ("gender", "code_gender", 10),
    ("age_years", "age_years", None),
    ("family_status", "name_family_status", 50),
    ("education_type", "name_education_type", 50),
    ("occupation_type", "occupation_type", 50),
    ("num_children", "cnt_children", None),
    ("employment_years", "employment_years", None),
    ("is_employment_anomaly", "is_employment_anomaly", None),
]
# Declared string lengths of Gold columns, keyed by gold column, with source.
DECLARED_LENGTHS = [
    ("gender", "code_gender", 10),
    ("family_status", "name_family_status", 50),
    ("education_type", "name_education_type", 50),
    ("occupation_type", "occupation_type", 50),
    ("contract_type", "name_contract_type", 50),
]
RISK_BAND_LENGTH = 10
RISK_BAND_DESCRIPTION_LENGTH = 100

DIM_CLIENT_SCHEMA = T.StructType([
    T.StructField("client_key", T.LongType(), False),
    T.StructField("sk_id_curr", T.LongType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("age_years", T.IntegerType(), True),
    T.StructField("family_status", T.StringType(), True),
    T.StructField("education_type", T.StringType(), True),
    T.StructField("occupation_type", T.StringType(), True),
    T.StructField("num_children", T.IntegerType(), True),
    T.StructField("employment_years", T.DoubleType(), True),
    T.StructField("is_employment_anomaly", T.IntegerType(), True),
])
DIM_LOAN_TYPE_SCHEMA = T.StructType([
    T.StructField("loan_type_key", T.LongType(), False),
    T.StructField("contract_type", T.StringType(), True),
])
DIM_RISK_BAND_SCHEMA = T.StructType([
    T.StructField("risk_band_key", T.LongType(), False),
    T.StructField("risk_band", T.StringType(), False),
    T.StructField("risk_band_description", T.StringType(), False),
])
FACT_COLUMNS = [
    "fact_key", "sk_id_curr", "client_key", "loan_type_key", "risk_band_key",
    "amt_income", "amt_credit", "amt_annuity", "debt_to_income_ratio",
    "credit_annuity_ratio", "risk_score", "is_default",
]
