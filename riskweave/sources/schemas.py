"""The declared schema of every input table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Event attributes that a partner can report; all are optional strings.
EVENT_ATTRIBUTES = (
    "eventoccurtime",
    "partnercode",
    "eventtype",
    "idnumber",
    "accountmobile",
    "deviceid",
    "accountemail",
    "qqnumber",
    "contact_mobile",
)

# Maps each history type to the event attribute that it is keyed by.
SIDE_KEYS = {"id": "idnumber", "mobile": "accountmobile"}

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampNTZType()
_HISTORY = ArrayType(MapType(_TEXT, _TEXT))
_VECTOR = ArrayType(DoubleType())


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "applications": _build_schema(value=_TEXT, mobile=_TEXT, test_date=_TEXT),
    "id_histories": _build_schema(id=_TEXT, id_value=_HISTORY),
    "mobile_histories": _build_schema(mobile=_TEXT, mobile_value=_HISTORY),
    "event_feed": _build_schema(
        event_id=_LONG, received_at=_TIME, **dict.fromkeys(EVENT_ATTRIBUTES, _TEXT)
    ),
    "token_documents": _build_schema(doc_id=_LONG, sentence=_TEXT),
    "loan_outcomes": _build_schema(
        doc_id=_LONG,
        id=_TEXT,
        applied_at=_TIME,
        defaulted=BooleanType(),
        observed_at=_TIME,
    ),
    "norm_lines": _build_schema(line_no=_LONG, line=_TEXT),
    "dictionary_lines": _build_schema(line_no=_LONG, file_name=_TEXT, line=_TEXT),
    "token_vectors": _build_schema(token=_TEXT, embedding=_VECTOR),
    "class_weights": _build_schema(label=_TEXT, weights=_VECTOR),
}


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def require_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` on a missing column or type mismatch; extra columns are allowed.

    ``TimestampType`` is accepted in place of ``TimestampNTZType`` and is read as UTC.
    """
    actual_types = {
        field.name: (
            _TIME if field.dataType == TimestampType() else field.dataType
        ).simpleString()
        for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
