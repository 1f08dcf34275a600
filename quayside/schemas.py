"""Declared schemas of the feeds and of the tables the lake keeps.

Types are declared rather than inferred: inference costs an extra pass over the data and
reads ZIP codes as numbers, losing their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 77 columns of an overnight submission file, in file order, with their types.
# submission_id is a long; every other number is a whole-dollar amount, year or count.
OVERNIGHT_FEED_COLUMNS: list[tuple[str, str]] = [
    ("submission_id", "bigint"), ("submission_status", "string"), ("submitted_on", "string"),
    ("underwriter", "string"), ("organization", "string"), ("street", "string"), ("city", "string"),
    ("state", "string"), ("zip", "string"), ("website", "string"), ("years_at_location", "int"),
    ("principal_name", "string"), ("years_in_business", "int"), ("nature_of_operation", "string"),
    ("previous_carrier", "string"), ("expiry_date", "string"), ("expiring_premium", "int"),
    ("building_owned", "string"), ("area_occupied", "string"), ("stories", "int"), ("year_built", "int"),
    ("age", "int"), ("class_of_construction", "string"), ("wall", "string"), ("roof", "string"),
    ("floor", "string"), ("roof_updated", "int"), ("wiring_updated", "int"), ("plumbing_updated", "int"),
    ("heating_updated", "int"), ("occupied_stories", "int"), ("adjacent_north", "string"),
    ("adjacent_south", "string"), ("adjacent_east", "string"), ("adjacent_west", "string"),
    ("fire_protection", "string"), ("fire_alarm", "string"), ("sprinklered", "string"),
    ("burglar_alarm", "string"), ("deadbolt_locks", "string"), ("other_protection", "string"),
    ("safe", "string"), ("safe_type", "string"), ("average_cash", "int"), ("maximum_cash", "int"),
    ("mortgagee", "string"), ("building_value", "int"), ("equipment_value", "int"),
    ("improvements_value", "int"), ("office_contents", "int"), ("edp_equipment", "int"),
    ("edp_data_media", "int"), ("laptops_projectors", "int"), ("customer_goods", "int"),
    ("others_property", "int"), ("stock_value", "int"), ("gross_earnings", "int"), ("profits", "int"),
    ("transit", "int"), ("employee_dishonesty", "int"), ("money_orders_securities", "int"),
    ("flood", "string"), ("earthquake", "string"), ("boiler", "string"), ("number_of_boilers", "int"),
    ("boiler_maintenance_contract", "string"), ("air_conditioning", "string"),
    ("central_air_conditioning", "string"), ("tons", "int"), ("air_conditioning_maintenance_contract", "string"),
    ("automatic_backup_power", "string"), ("voltage_surge_suppression", "string"), ("claim_date", "string"),
    ("claim_description", "string"), ("claim_amount", "int"), ("signed_name", "string"),
    ("title_position", "string"),
]

OVERNIGHT_FEED_NAMES = [name for name, _ in OVERNIGHT_FEED_COLUMNS]

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}

OVERNIGHT_FEED_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in OVERNIGHT_FEED_COLUMNS])

# The three columns that replace the clear ZIP in every table outside the token root.
ZIP_COLUMNS = ["masked_zip_4_chars", "masked_zip_2_chars", "zip_token"]

# The raw overnight batch: every feed column but zip, then the ZIP columns.
RAW_OVERNIGHT_NAMES = [n for n in OVERNIGHT_FEED_NAMES if n != "zip"] + ZIP_COLUMNS

# The current-submissions table: raw overnight columns plus the batch's ingest time.
CURRENT_NAMES = RAW_OVERNIGHT_NAMES + ["timestamp"]

# Lineage carried by every stored version of a submission.
LINEAGE_NAMES = ["_commit_time", "_commit_seqno", "_record_key", "_partition_path", "_file_name"]

# Columns an ingest job returns from the current table.
SNAPSHOT_NAMES = [
    "submission_id", "submitted_on", "submission_status", "underwriter", "organization", "street",
    "city", "state", "year_built", "building_value", "claim_amount", "masked_zip_4_chars",
    "masked_zip_2_chars", "zip_token", "timestamp",
]

# Child elements of an intraday <Submission> message, in document order.
XML_FIELDS = ["SubmissionID", "SubmissionDate", "SubmissionStatus", "Underwriter", "Company", "Street",
              "City", "State", "Zip", "YearBuilt", "BuildingValue"]

# Element name to table column name for intraday messages.
XML_TO_COLUMN = {
    "SubmissionID": "submission_id", "SubmissionDate": "submitted_on",
    "SubmissionStatus": "submission_status", "Underwriter": "underwriter", "Company": "organization",
    "Street": "street", "City": "city", "State": "state", "Zip": "zip", "YearBuilt": "year_built",
    "BuildingValue": "building_value",
}

# The thirteen raw intraday columns, in order.
RAW_INTRADAY_NAMES = ["submission_id", "submitted_on", "submission_status", "underwriter", "organization",
                      "street", "city", "state", "year_built", "building_value"] + ZIP_COLUMNS

# The twelve columns an intraday update overwrites on a known submission.
PATCH_COLUMNS = [c for c in RAW_INTRADAY_NAMES if c != "submission_id"]

SUBMISSION_XML_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in XML_FIELDS])

# A message body is either one <Submission> or a <Submissions> root holding several; the reader puts an
# outer element around it, ended by <Closed/>.
MESSAGE_XML_SCHEMA = T.StructType([
    T.StructField("Submission", T.ArrayType(SUBMISSION_XML_STRUCT)),
    T.StructField("Submissions", T.ArrayType(T.StructType([T.StructField("Submission", T.ArrayType(SUBMISSION_XML_STRUCT))]))),
    T.StructField("Closed", T.ArrayType(T.StringType())),
    T.StructField("_VALUE", T.StringType()),
    T.StructField("_corrupt_record", T.StringType())])

# Speech-to-text result of one call.
TRANSCRIPT_RESULTS = T.StructType([
    T.StructField("transcripts", T.ArrayType(T.StructType([T.StructField("transcript", T.StringType())]))),
    T.StructField("speaker_labels", T.StructType([
        T.StructField("speakers", T.IntegerType()),
        T.StructField("segments", T.ArrayType(T.StructType([
            T.StructField("items", T.ArrayType(T.StructType([
                T.StructField("start_time", T.StringType()),
                T.StructField("end_time", T.StringType()),
                T.StructField("speaker_label", T.StringType()),
            ]))),
        ]))),
    ])),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("alternatives", T.ArrayType(T.StructType([T.StructField("content", T.StringType())]))),
    ]))),
])

# A call metadata document; numbers are read as text so that a quoted number still counts.
CALL_METADATA_JSON = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("ClaimId", T.StringType()),
    T.StructField("RecordPath", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

CHANNEL_STRUCT = T.StructType([T.StructField("SpeakerLabel", T.StringType()),
                               T.StructField("Text", T.StringType())])

SENTIMENT_NAMES = ["speaker_label", "sentiment", "positive_score", "negative_score", "neutral_score",
                   "mixed_score"]
KEY_PHRASE_NAMES = ["speaker_label", "text", "score", "begin_offset", "end_offset"]
ENTITY_NAMES = ["speaker_label", "score", "text", "type", "begin_offset", "end_offset"]
CALL_KEY = ["customer_id", "claim_id", "session_id"]
