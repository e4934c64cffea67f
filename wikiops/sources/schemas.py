"""Schema definitions for the wiki tables. The first column of each table is its leading key."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a table is missing a declared column or a column has the wrong type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "wiki_page": _build_schema(
        page_id=ID,
        page_namespace=INTEGER,
        page_title=TEXT,
        page_is_redirect=INTEGER,
        page_latest=ID,
    ),
    "revision": _build_schema(
        rev_id=ID,
        rev_page=ID,
        rev_parent_id=ID,
        rev_actor=ID,
        rev_timestamp=TIMESTAMP,
        rev_text=TEXT,
    ),
    "categorylinks": _build_schema(
        cl_from=ID, cl_to=TEXT, cl_type=TEXT, cl_timestamp=TIMESTAMP
    ),
    "linktarget": _build_schema(lt_id=ID, lt_namespace=INTEGER, lt_title=TEXT),
    "pagelinks": _build_schema(pl_from=ID, pl_from_namespace=INTEGER, pl_target_id=ID),
    "templatelinks": _build_schema(
        tl_from=ID, tl_from_namespace=INTEGER, tl_namespace=INTEGER, tl_title=TEXT
    ),
    "actor": _build_schema(actor_id=ID, actor_user=ID, actor_name=TEXT),
    "user_groups": _build_schema(ug_user=ID, ug_group=TEXT),
    "globaluser": _build_schema(gu_id=ID, gu_name=TEXT, gu_groups=ArrayType(TEXT)),
    "pagetriage_page": _build_schema(
        ptrp_page_id=ID,
        ptrp_reviewed=INTEGER,
        ptrp_last_reviewed_by=ID,
        ptrp_created=TIMESTAMP,
        ptrp_reviewed_updated=TIMESTAMP,
        ptrp_deleted=INTEGER,
        ptrp_tags=ArrayType(_build_schema(tag_id=INTEGER, tag_value=TEXT)),
    ),
    "pending_changes": _build_schema(
        page_id=ID, stable_revid=ID, revid=ID, diff_size=INTEGER, polled_at=TIMESTAMP
    ),
    "recentchanges": _build_schema(
        rc_id=ID,
        rc_timestamp=TIMESTAMP,
        rc_type=TEXT,
        rc_cur_id=ID,
        rc_namespace=INTEGER,
        rc_title=TEXT,
        rc_this_oldid=ID,
        rc_last_oldid=ID,
        rc_user_text=TEXT,
        rc_snippet=TEXT,
        rc_text=TEXT,
    ),
}


def _schema_without_column(table_name: str, column_name: str) -> StructType:
    return StructType(
        [field for field in SCHEMAS[table_name] if field.name != column_name]
    )


# A database replica has no revision text or event logs, and normalizes arrays into separate tables.
REPLICA_SCHEMAS = {
    **{
        name: SCHEMAS[name]
        for name in SCHEMAS
        if name not in ("pending_changes", "recentchanges")
    },
    "revision": _schema_without_column("revision", "rev_text"),
    "pagetriage_page": _schema_without_column("pagetriage_page", "ptrp_tags"),
    "pagetriage_page_tags": _build_schema(
        ptrpt_page_id=ID, ptrpt_tag_id=INTEGER, ptrpt_value=TEXT
    ),
    "globaluser": _schema_without_column("globaluser", "gu_groups"),
    "global_user_groups": _build_schema(gug_user=ID, gug_group=TEXT),
}


def validate_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a `SchemaError` listing any expected columns that are missing or have the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
