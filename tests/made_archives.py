"""Synthetic test archives and a pure-Python reference reader to compare the library against."""

import csv
import io
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

DIALECTS = [
    {},
    {"fieldsTerminatedBy": "\\t", "fieldsEnclosedBy": "", "ignoreHeaderLines": "1"},
    {
        "fieldsTerminatedBy": ";",
        "encoding": "windows-1252",
        "linesTerminatedBy": "\\r\\n",
    },
    {"fieldsTerminatedBy": "|", "encoding": "UTF-16", "ignoreHeaderLines": "2"},
    {"fieldsEnclosedBy": "'", "encoding": "ISO-8859-1", "ignoreHeaderLines": "1"},
]


def _replace_in_descriptor(old: str, new: str):
    return lambda files: files | {
        "meta.xml": files["meta.xml"].replace(old.encode(), new.encode())
    }


def _remove_file(name: str):
    return lambda files: {
        path: content for path, content in files.items() if path != name
    }


def _build_corrupt_zip(files: dict) -> bytes:
    return build_zip(files | {"notes.txt": b"unrelated"}, zipfile.ZIP_STORED).replace(
        b"unrelated", b"Unrelated"
    )


# Case name -> (function that corrupts an archive, expected validation status).
INVALID_ARCHIVE_CASES = {
    "cut zip": (lambda files: build_zip(files)[:-30], "BAD_ZIP"),
    "empty zip file": (lambda files: b"", "BAD_ZIP"),
    "wrong checksum": (_build_corrupt_zip, "BAD_ZIP"),
    "no descriptor": (_remove_file("meta.xml"), "NO_DESCRIPTOR"),
    "no files": (lambda files: {}, "NO_DESCRIPTOR"),
    "cut descriptor": (_replace_in_descriptor("</archive>", ""), "BAD_DESCRIPTOR"),
    "two cores": (_replace_in_descriptor("extension", "core"), "BAD_DESCRIPTOR"),
    "unknown encoding": (
        _replace_in_descriptor("<core ", '<core encoding="runes" '),
        "BAD_DESCRIPTOR",
    ),
    "bad index": (_replace_in_descriptor('index="2"', 'index="two"'), "BAD_DESCRIPTOR"),
    "location outside": (
        _replace_in_descriptor(">Occurrence.txt", ">../Occurrence.txt"),
        "UNSAFE_PATH",
    ),
    "file outside": (lambda files: files | {"../../escaped.txt": b"x"}, "UNSAFE_PATH"),
    "absolute file": (lambda files: files | {"/escaped.txt": b"x"}, "UNSAFE_PATH"),
    "missing file": (_remove_file("more/Multimedia.txt"), "MISSING_MEMBER"),
    "other case": (
        _replace_in_descriptor(">Occurrence.txt", ">occurrence.txt"),
        "MISSING_MEMBER",
    ),
}


def build_archive_files(
    core: list[tuple], extensions: dict[str, list[tuple]], dialect: dict
) -> dict[str, bytes]:
    """Build archive files from ``(id, terms)`` rows, splitting each member across two files."""
    encoding, delimiter, quote, line_terminator, header_lines = _parse_dialect(dialect)

    def format_cell(value: str | None) -> str:
        value = value or ""
        if not quote:
            return value.translate(dict.fromkeys(map(ord, delimiter + "\r\n"), " "))
        needs_quotes = value.startswith(quote) or set(value) & set(delimiter + "\r\n")
        return (
            quote + value.replace(quote, quote * 2) + quote if needs_quotes else value
        )

    files, members = {}, []
    for row_type, rows in {"Occurrence": core, **extensions}.items():
        terms = list(dict.fromkeys(term for _, values in rows for term in values))
        lines = [
            delimiter.join(map(format_cell, ["-", id, *map(values.get, terms)]))
            for id, values in rows
        ]
        lines = [
            line + delimiter + "extra" if n % 2 else line.rstrip(delimiter)
            for n, line in enumerate(lines)
        ]
        lines_by_file = {
            f"{row_type}.txt": lines[::2] + ["", ""],
            f"more/{row_type}.txt": [""] + lines[1::2],
        }
        for name, file_lines in lines_by_file.items():
            bom = "\ufeff" if encoding == "UTF-8" else ""
            files[name] = (
                bom + line_terminator.join(["header"] * header_lines + file_lines)
            ).encode(encoding, "replace")
        tag, id_tag = ("extension", "coreid") if members else ("core", "id")
        fields = [
            f'<field index="{n}" term="http://t.example/{term}"/>'
            for n, term in enumerate(terms, 2)
        ]
        members.append(f"""<{tag} rowType="http://t.example/{row_type}"
                {" ".join(f"{key}={quoteattr(value)}" for key, value in dialect.items())}>
            <files>{"".join(f"<location>{name}</location>" for name in lines_by_file)}</files>
            <{id_tag} index="1"/>{"".join(fields)}
            <field default="here" term="http://other.example/locality"/>
            <field index="99" default="d" term="http://t.example/fallback"/>
            </{tag}>""")
    return files | {
        "meta.xml": f'<archive xmlns="urn:any">{"".join(members)}</archive>'.encode()
    }


def build_zip(
    files: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_delivery(files: dict[str, bytes] | bytes, as_zip: bool) -> dict:
    if isinstance(files, bytes) or as_zip:
        return {
            "zip_bytes": files if isinstance(files, bytes) else build_zip(files),
            "folder_files": None,
        }
    entries = [
        {"file_name": name, "file_bytes": content} for name, content in files.items()
    ]
    return {
        "zip_bytes": None,
        "folder_files": [entry | {"file_bytes": None} for entry in entries] + entries,
    }


def read_delivery(row: dict) -> dict:
    """Return a delivery with its ``status`` and its parsed ``fields``, ``rows`` and ``ragged`` rows.

    The three lists are empty if the archive is invalid.
    """
    empty_result = row | {"fields": [], "rows": [], "ragged": []}
    try:
        if row["zip_bytes"] is None:
            files = {
                entry["file_name"]: entry["file_bytes"] or b""
                for entry in row["folder_files"] or []
            }
        else:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            files = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return empty_result | {"status": "BAD_ZIP"}
    if "meta.xml" not in files:
        return empty_result | {"status": "NO_DESCRIPTOR"}
    try:
        root = ElementTree.fromstring(files["meta.xml"])
        (_,) = root.findall("{*}core")
        fields = [
            field
            for member_no, member in enumerate(root)
            for field in _parse_fields(member_no, member)
        ]
    except (ElementTree.ParseError, LookupError, ValueError):
        return empty_result | {"status": "BAD_DESCRIPTOR"}
    locations = [location.text for location in root.findall(".//{*}location")]
    if any(
        name.startswith("/") or "/../" in f"/{name}/" for name in [*files, *locations]
    ):
        return empty_result | {"status": "UNSAFE_PATH"}
    if not set(locations) <= set(files):
        return empty_result | {"status": "MISSING_MEMBER"}
    rows = [
        record
        for member_no, member in enumerate(root)
        for record in _read_rows(member_no, member, files)
    ]
    ragged_rows = [
        record
        for member_no, member in enumerate(root)
        for record in _find_ragged_rows(member_no, member, files)
    ]
    return row | {"status": "OK", "fields": fields, "rows": rows, "ragged": ragged_rows}


def _parse_dialect(attributes) -> tuple:
    return (
        attributes.get("encoding", "UTF-8"),
        attributes.get("fieldsTerminatedBy", ",").encode().decode("unicode_escape"),
        attributes.get("fieldsEnclosedBy", '"'),
        attributes.get("linesTerminatedBy", "\n").encode().decode("unicode_escape"),
        int(attributes.get("ignoreHeaderLines", 0)),
    )


def _parse_fields(member_no: int, member) -> list[dict]:
    encoding, delimiter, quote, _, header_lines = _parse_dialect(member)
    "x".encode(encoding)
    elements = member.findall("{*}field")
    short_names = [element.get("term").split("/")[-1] for element in elements]
    return [
        {
            "member_no": member_no,
            "field_no": field_no,
            "row_type": member.get("rowType").split("/")[-1],
            "term": (
                element.get("term")
                if short_names[field_no] in short_names[:field_no]
                else short_names[field_no]
            ),
            "column_index": element.get("index") and int(element.get("index")),
            "default_value": element.get("default"),
            "encoding": encoding,
            "delimiter": delimiter,
            "quoted": quote != "",
            "header_lines": header_lines,
        }
        for field_no, element in enumerate(elements)
    ]


def _get_id_index(member) -> int:
    return int(
        member.find("{*}id" if member.tag.endswith("core") else "{*}coreid").get(
            "index"
        )
    )


def _parse_lines(member, content: bytes) -> list[list[str]]:
    encoding, delimiter, quote, _, header_lines = _parse_dialect(member)
    text = content.decode(encoding, "replace").removeprefix("\ufeff")
    reader = csv.reader(
        io.StringIO(text, newline=""), delimiter=delimiter, quotechar=quote or None
    )
    return list(filter(None, list(reader)[header_lines:]))


def _read_rows(member_no: int, member, files: dict):
    fields = _parse_fields(member_no, member)
    for location in member.findall(".//{*}location"):
        for line in _parse_lines(member, files[location.text]):
            cells = dict(enumerate(line))
            terms = {
                f["term"]: cells.get(f["column_index"]) or f["default_value"]
                for f in fields
            }
            yield {
                "is_core": member.tag.endswith("core"),
                "row_type": member.get("rowType").split("/")[-1],
                "id": cells.get(_get_id_index(member)) or None,
                "terms": {term: value for term, value in terms.items() if value},
            }


def _find_ragged_rows(member_no: int, member, files: dict):
    declared_cells = 1 + max(int(element.get("index", 0)) for element in member)
    for name in {location.text for location in member.findall(".//{*}location")}:
        for row_no, line in enumerate(_parse_lines(member, files[name]), 1):
            if len(line) < declared_cells or any(line[declared_cells:]):
                yield {
                    "member_no": member_no,
                    "file_name": name,
                    "row_no": row_no,
                    "id": dict(enumerate(line)).get(_get_id_index(member)) or None,
                    "fault": "SHORT" if len(line) < declared_cells else "LONG",
                    "cells": len(line),
                    "declared_cells": declared_cells,
                }
