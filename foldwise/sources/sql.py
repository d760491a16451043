"""DuckDB SQL fragments that specify how delivered CSV records are parsed."""

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# CTE that splits each record into the field list ``f`` and flags whether its quoting is valid.
SPLIT_RECORDS = f"""
split_records AS (
    SELECT record_id, feed,
           regexp_full_match(record_text, '{FIELD_PATTERN}(,{FIELD_PATTERN})*') AS is_well_quoted,
           list_transform(
               regexp_extract_all(',' || record_text, ',{FIELD_PATTERN}', 1),
               lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)) AS f
    FROM csv_records
)"""


def is_optional_decimal(field: str) -> str:
    """Build a SQL predicate that matches an empty field or a finite decimal number."""
    return (
        f"(trim({field}, ' ') = '' OR regexp_full_match({field}, ' *{DECIMAL_PATTERN} *')"
        f" AND isfinite(try_cast({field} AS DOUBLE)))"
    )


def typed_fields_sql(schema: str) -> str:
    """Build a select list that casts the fields ``f`` of an 'ok' record to the schema's columns."""
    columns = (column.split() for column in schema.replace("_NTZ", "").split(","))
    return ", ".join(
        f"if(status = 'ok', try_cast(nullif(f[{index}], '') AS {sql_type}), NULL) AS {name}"
        for index, (name, sql_type) in enumerate(columns, start=1)
    )
