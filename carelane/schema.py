"""Column lists, Spark schemas and fixed domain constants.

The encounter record has 49 fields; the cleaned scoring shape keeps
``patient_nbr`` and 41 model features.  The order of the feature lists below
is the order of the model's feature vector.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 medication columns, in record order.
MEDICATIONS = [
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide",
    "examide", "citoglipton", "insulin", "glyburide_metformin",
    "glipizide_metformin", "glimepiride_pioglitazone", "metformin_rosiglitazone",
    "metformin_pioglitazone",
]

_INT, _LONG, _STR = T.IntegerType(), T.LongType(), T.StringType()

# The 49 encounter fields as (name, type), in record order.
ENCOUNTER_FIELDS = [
    ("encounter_id", _LONG), ("patient_nbr", _LONG),
    ("race", _STR), ("gender", _STR), ("age", _STR), ("weight", _STR),
    ("admission_type_id", _INT), ("discharge_disposition_id", _INT),
    ("admission_source_id", _INT), ("time_in_hospital", _INT),
    ("payer_code", _STR), ("medical_specialty", _STR),
    ("num_lab_procedures", _INT), ("num_procedures", _INT), ("num_medications", _INT),
    ("number_outpatient", _INT), ("number_emergency", _INT), ("number_inpatient", _INT),
    ("diag_1", _STR), ("diag_2", _STR), ("diag_3", _STR),
    ("number_diagnoses", _INT), ("max_glu_serum", _STR), ("a1c_result", _STR),
] + [(m, _STR) for m in MEDICATIONS] + [("change", _STR), ("diabetes_med", _STR)]

ENCOUNTER_COLUMNS = [n for n, _ in ENCOUNTER_FIELDS]
ENCOUNTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ENCOUNTER_FIELDS])

# The raw labelled history: the 49 fields, then the text label.
HISTORY_RAW_FIELDS = ENCOUNTER_FIELDS + [("readmitted", _STR)]
HISTORY_RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_RAW_FIELDS])

# Sparse columns the stream cleaning drops by name, and identifiers never used as features.
SPARSE_COLUMNS = ["weight", "payer_code", "medical_specialty", "max_glu_serum", "a1c_result"]
ID_COLUMNS = ["encounter_id", "admission_type_id"]

# The number that stands for all patients who are not registered.
PLACEHOLDER_PATIENT = 100_000_000

# Discharge dispositions after which a readmission is impossible (death, hospice).
TERMINAL_DISCHARGE_IDS = [11, 13, 14, 19, 20, 21]

DIAGNOSIS_COLUMNS = ["diag_1", "diag_2", "diag_3"]

# The 41 model features, in feature-vector order.
FEATURES = [
    n for n in ENCOUNTER_COLUMNS
    if n not in ("encounter_id", "patient_nbr") + tuple(SPARSE_COLUMNS) + ("admission_type_id",)
]
_TYPES = dict(ENCOUNTER_FIELDS)
TEXT_FEATURES = [n for n in FEATURES if isinstance(_TYPES[n], T.StringType)]
NUMERIC_FEATURES = [n for n in FEATURES if not isinstance(_TYPES[n], T.StringType)]
# The eight counts that are z-scored for training; the two coded ids stay raw.
SCALED_FEATURES = [
    "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
]
INTEGER_COLUMNS = [n for n, t in ENCOUNTER_FIELDS if not isinstance(t, T.StringType)]

# The cleaned scoring shape: patient_nbr and the 41 features.
CLEANED_COLUMNS = ["patient_nbr"] + FEATURES
CLEANED_SCHEMA = T.StructType(
    [T.StructField("patient_nbr", _LONG, True)] + [T.StructField(n, _TYPES[n], True) for n in FEATURES]
)
HISTORY_COLUMNS = CLEANED_COLUMNS + ["readmitted"]
SCORE_COLUMNS = ["timestamp", "prediction", "proba_0", "proba_1"]
SCORED_COLUMNS = CLEANED_COLUMNS + SCORE_COLUMNS
SCORED_SCHEMA = T.StructType(CLEANED_SCHEMA.fields + [
    T.StructField("timestamp", T.TimestampType()), T.StructField("prediction", T.IntegerType()),
    T.StructField("proba_0", T.FloatType()), T.StructField("proba_1", T.FloatType()),
])

MISSING_TEXT = "unknown"

# The five classifiers of a retraining run, in training order.
MODEL_NAMES = [
    "random_forest", "boosted_leafwise", "boosted_depthwise", "logistic_regression", "decision_tree",
]
RUN_METRICS = ["accuracy", "auc", "recall", "precision", "false_positive_rate", "training_time_seconds"]

assert len(FEATURES) == 41 and len(TEXT_FEATURES) == 31 and len(NUMERIC_FEATURES) == 10
