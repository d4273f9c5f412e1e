"""Sequential reference parser for the CSV dialect, used to validate the library's parser."""

import re

_FIELD = re.compile(r'"((?:[^"]|"")*+)"|([^",\r\n][^,\r\n]*|)')


def parse_csv_reference(content: bytes, names: list[str]) -> list[tuple] | None:
    """Return the named columns of each record, or None if the file is malformed."""
    try:
        text = content.decode("utf-8-sig") + "\n"
    except UnicodeDecodeError:
        return None
    records, fields, position = [], [], 0
    while position < len(text):
        field_match = _FIELD.match(text, position)
        delimiter = text[field_match.end()]
        position = field_match.end() + 1
        if delimiter not in ",\r\n":
            return None
        fields.append(
            field_match[2] or (field_match[1] or "").replace('""', '"') or None
        )
        if delimiter != ",":
            records += [fields] if len(fields) > 1 or field_match[0] else []
            fields = []
    header, *records = records or [[]]
    if any(header.count(name) != 1 for name in names) or any(
        len(r) > len(header) for r in records
    ):
        return None
    return [
        tuple(dict(zip(header, record)).get(name) for name in names)
        for record in records
    ]
