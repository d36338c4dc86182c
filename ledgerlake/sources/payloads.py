"""Channel uploads: JSON arrays of transaction objects inside a text column.

Spark's JSON reader is lenient (it accepts single quotes, ``NaN``, text
after the value, and wraps a lone object as an array) and rewrites number
text (``1e1`` becomes ``10.0``).  Deciding whether an upload is valid JSON
and keeping each number's text as written therefore uses a strict parser:
Python's standard ``json`` module over Arrow batches, applied
per upload on the executors.  It only splits one payload into its
elements; cleaning, typing and deduplication stay in Spark expressions.
"""

from __future__ import annotations

import sys

import json
import re

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.schemas import TRANSACTION_COLUMNS

# Functions of this module run inside Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT = T.StructType([T.StructField("position", T.IntegerType())]
                       + [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS])
PARSED = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("elements", T.ArrayType(ELEMENT)),
])

UPLOAD_KEYS = ["payload_id", "feed_date", "channel"]
STATUS_OK, STATUS_NOT_JSON, STATUS_NOT_ARRAY = "ok", "not_json", "not_array"


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


#: Strings and brackets of a JSON text, and halves of surrogate pairs, which no UTF-8 text can hold.
_STRINGS_AND_BRACKETS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _load(text):
    return json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject_constant)


def _flattened(text):
    """The same JSON with each container inside a field replaced by a string of its compact text.

    Containers are checked one level at a time as they close, so nesting of any
    depth needs no recursion.
    """
    open_, done = [], 0  # open_: where each open container begins, and its text so far
    top = []
    for m in _STRINGS_AND_BRACKETS.finditer(text):
        parts = open_[-1][1] if open_ else top
        token = m.group()
        if token[0] == '"':
            continue
        if token in "[{":
            parts.append(text[done:m.start()])
            open_.append((m.start(), []))
            done = m.start()
            continue
        if not open_:
            raise ValueError("unbalanced brackets")
        start, parts = open_.pop()
        parts.append(text[done:m.end()])
        done, own = m.end(), "".join(parts)
        if len(open_) >= 2:
            _load(own)
            own = "0" if len(open_) > 2 else json.dumps(_compact(text[start:m.end()]))
        (open_[-1][1] if open_ else top).append(own)
    if open_:
        raise ValueError("unbalanced brackets")
    return "".join(top) + text[done:]


def _compact(text):
    """JSON text without the white space between its tokens."""
    pieces, at = [], 0
    for m in re.finditer(r'"(?:[^"\\]|\\.)*"', text, re.DOTALL):
        pieces += ["".join(text[at:m.start()].split()), m.group()]
        at = m.end()
    return "".join(pieces) + "".join(text[at:].split())


def _field_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return _LONE_SURROGATE.sub("\ufffd", text)


def split_payload(text):
    """(status, elements) for one payload text; numbers keep their text as written."""
    if text is None:
        return STATUS_NOT_JSON, []
    try:
        try:
            value = _load(text)
        except RecursionError:
            value = _load(_flattened(text))
    except ValueError:
        return STATUS_NOT_JSON, []
    if not isinstance(value, list):
        return STATUS_NOT_ARRAY, []
    rows = []
    for i, element in enumerate(value):
        if isinstance(element, dict):
            rows.append({"position": i, **{c: _field_text(element.get(c)) for c in TRANSACTION_COLUMNS}})
    return STATUS_OK, rows


#: Uploads parsed at once, so that a worker never holds the elements of a whole Arrow batch.
UPLOADS_AT_ONCE = 64


def parsed_parts(batches, names: list[str], kind: pa.DataType, parse):
    """Record batches whose last column, the payload text, is replaced by its parse, a few uploads at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, UPLOADS_AT_ONCE):
            *kept, texts = batch.slice(at, UPLOADS_AT_ONCE).columns
            yield pa.RecordBatch.from_arrays([*kept, pa.array([parse(t) for t in texts.to_pylist()], kind)], names)


def _map_payloads(uploads: DataFrame, keep: list[str], kind: T.StructType, parse) -> DataFrame:
    """The columns ``keep`` of every upload and, as ``_parsed``, what ``parse`` makes of its payload text."""
    schema = T.StructType([*uploads.select(*keep).schema.fields, T.StructField("_parsed", kind)])
    made, names = to_arrow_schema(schema).field("_parsed").type, schema.names
    return uploads.select(*keep, F.col("payload").alias("_text")).mapInArrow(lambda batches: parsed_parts(batches, names, made, parse), schema)


def with_parsed(uploads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Uploads (all columns or those in ``keep``) with ``_parsed``, the status and elements of the payload."""
    return _map_payloads(uploads, keep or uploads.columns, PARSED, lambda text: dict(zip(PARSED.names, split_payload(text))))


def with_status(uploads: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of the uploads with ``_parsed``, which has only the status: no element leaves the worker."""
    return _map_payloads(uploads, keep, T.StructType([PARSED["status"]]), lambda text: {"status": split_payload(text)[0]})


def json_array_scan(uploads: DataFrame, parsed: bool = False) -> DataFrame:
    """One row per object of each valid upload: ``payload_id, position`` and the six fields as text."""
    p = uploads if parsed else with_parsed(uploads, UPLOAD_KEYS)
    ok = p.where(F.col("_parsed.status") == STATUS_OK)
    return ok.select(*UPLOAD_KEYS, F.inline("_parsed.elements"))


def payload_quarantine(uploads: DataFrame, parsed: bool = False, keep_payload: bool = False) -> DataFrame:
    """Uploads that are not one JSON array: ``payload_id, feed_date, channel, reason`` (and the payload)."""
    payload = ["payload"] if keep_payload else []
    p = uploads if parsed else with_status(uploads, UPLOAD_KEYS + payload)
    bad = p.where(F.col("_parsed.status") != STATUS_OK)
    return bad.select(*UPLOAD_KEYS, F.col("_parsed.status").alias("reason"), *payload)
