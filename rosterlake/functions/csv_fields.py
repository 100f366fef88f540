"""Split CSV records whose field count is not known in advance.

Spark's CSV reader requires one schema per scan and does not expose a record's field count. This
expression handles any number of fields, so files with different headers can be read in one pass.
"""

# Matches a comma followed by one field, either quoted (with quotes escaped as "") or unquoted.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_UNQUOTED = """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""


def split_csv_fields(record: str) -> str:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes.

    A trailing comma adds an empty field.
    """
    fields = f"transform(regexp_extract_all(concat(',', {record}), r'{_FIELD}'), f -> {_UNQUOTED})"
    return f"if(contains({record}, '\"'), {fields}, split({record}, ','))"
