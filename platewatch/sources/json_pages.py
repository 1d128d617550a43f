"""Parse response bodies that are expected to be JSON arrays of objects.

This is the only place where raw rows are processed in Python. Spark's JSON functions reformat numbers
(1e2 becomes 100.0), accept a single object as an array and ignore trailing text, but Bronze must preserve
source values and malformed pages must be detected. Bodies arrive in Arrow batches and are parsed one at a time.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORDS_TYPE = "array<map<string,string>>"
_PAGE_STATS_TYPE = (
    "struct<records:int,keys:array<struct<key:string,kind:string,uses:int>>>"
)
_RECORDS_ARROW_TYPE = pa.list_(pa.map_(pa.string(), pa.string()))
_KEY_USAGE_ARROW_TYPE = pa.struct(
    {"key": pa.string(), "kind": pa.string(), "uses": pa.int32()}
)
_PAGE_ARROW_TYPE = pa.struct(
    {
        "census": pa.struct(
            {"records": pa.int32(), "keys": pa.list_(_KEY_USAGE_ARROW_TYPE)}
        ),
        "content": _RECORDS_ARROW_TYPE,
    }
)

# Flush decoded pages once their input size or page count reaches these limits.
SLICE_BYTES = 2**20
SLICE_PAGES = 256

_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")

# Numbers are parsed as bytes to preserve their exact text and distinguish them from strings.
_KIND_OF_TYPE = {
    str: "string",
    type(None): "null",
    dict: "nested",
    list: "nested",
    bytes: "other",
    bool: "other",
}


def page_records(body: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse a page into an array of string maps, one per record, or null if the page is malformed.

    Strings are unescaped, nulls are preserved, and other values are serialized as JSON. If `keys` is
    given, only those keys are converted and returned.
    """

    def decode(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _convert_pages(
            bodies, lambda page: _page_to_records(page, keys), _RECORDS_ARROW_TYPE
        )

    return arrow_udf(decode, _RECORDS_TYPE)(body)


def decode_page(body: Column, with_content: bool) -> Column:
    """Parse a page into a struct of `census` and optional `content` (see `page_records`), or null if malformed.

    `census` holds compact page statistics: `records` is the record count, and `keys` counts records by key and
    value `kind`: 'string', 'null', 'nested' (objects and arrays) or 'other' (numbers and booleans).
    """

    def decode(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _convert_pages(
            bodies,
            lambda page: (
                _compute_page_stats(page),
                _page_to_records(page) if with_content else None,
            ),
            _PAGE_ARROW_TYPE,
        )

    return arrow_udf(
        decode, f"struct<census:{_PAGE_STATS_TYPE},content:{_RECORDS_TYPE}>"
    )(body)


def parse_page(body: str | None) -> list[dict] | None:
    """Return the parsed records, or None if the body is not a strictly valid JSON array of objects."""
    if body is None:
        return None
    try:
        page = _parse_json(body)
        if _SURROGATE_ESCAPE.search(body):
            # JSON allows escaped unpaired surrogates, which cannot be encoded as UTF-8.
            page = _parse_json(_to_json(page).encode(errors="replace").decode())
    except (ValueError, RecursionError):
        return None
    return (
        page
        if type(page) is list and all(type(record) is dict for record in page)
        else None
    )


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _to_json(value: object) -> str:
    """Serialize to JSON iteratively, as nesting may exceed the recursion limit. Bytes are emitted verbatim."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if type(value) is str:
            parts.append(json.encoder.encode_basestring(value))
        elif type(value) is bytes:
            parts.append(value.decode())
        elif type(value) is list:
            tokens = [part for item in value for part in (b",", item)]
            stack += reversed([b"[", *tokens[1:], b"]"])
        elif type(value) is dict:
            tokens = [
                part for key, item in value.items() for part in (b",", key, b":", item)
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        else:
            parts.append(json.dumps(value))
    return "".join(parts)


def _page_to_records(
    page: list[dict], keys: Sequence[str] | None = None
) -> list[list[tuple[str, str | None]]]:
    return [_stringify_record(record, keys) for record in page]


def _stringify_record(
    record: dict, keys: Sequence[str] | None
) -> list[tuple[str, str | None]]:
    items = record.items() if keys is None else zip(keys, map(record.get, keys))
    return [
        (key, value if type(value) is str or value is None else _to_json(value))
        for key, value in items
    ]


def _compute_page_stats(page: list[dict]) -> tuple[int, list[tuple[str, str, int]]]:
    key_type_counts = Counter(
        chain.from_iterable(zip(record, map(type, record.values())) for record in page)
    )
    return len(page), [
        (key, _KIND_OF_TYPE[value_type], count)
        for (key, value_type), count in key_type_counts.items()
    ]


def _convert_pages(
    batches: Iterable[pa.Array],
    convert: Callable[[list[dict]], object],
    arrow_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Convert pages, holding only one parsed page and one Arrow output slice regardless of input batch size."""
    buffer, input_size = [], 0
    for body in chain.from_iterable(batches):
        text = body.as_py()
        page = parse_page(text)
        buffer.append(pa.array([None if page is None else convert(page)], arrow_type))
        input_size += len(text or "")
        if input_size >= SLICE_BYTES or len(buffer) == SLICE_PAGES:
            yield pa.concat_arrays(buffer)
            buffer, input_size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
