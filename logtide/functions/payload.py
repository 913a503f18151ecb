"""Top-level field extraction from JSON payload text.

Spark's JSON reader re-renders numbers (``2e2`` becomes ``200.0``) and accepts
trailing text after the object, so the exact "value as written" and the
"exactly one object" test are done by a small vectorised helper that runs
inside Arrow batches on the executors. It uses the standard library JSON
scanner to find each top-level value's span and copies that span verbatim.
"""

from __future__ import annotations

import json
import sys
from json.decoder import scanstring

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.sources.tables import PAYLOAD_FIELDS

# Ship this module's code with the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = " \t\n\r"
_FIELD_POS = {name: i for i, name in enumerate(PAYLOAD_FIELDS)}


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    # Built where it is used: the C scanner inside a decoder cannot be pickled into a task.
    # A number's text is copied from the source, so its digits need not be converted.
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=bool, parse_float=bool)


def _skip_ws(s: str, i: int) -> int:
    n = len(s)
    while i < n and s[i] in _WS:
        i += 1
    return i


def parse_top_level(text: str | None, decoder: json.JSONDecoder | None = None) -> tuple[bool, list, int]:
    """Return (malformed, nine field texts, present-key bit mask) for one payload.

    A field's text is the unescaped string for JSON strings and the exact source
    text for numbers, booleans, arrays and objects; JSON null gives None. Nesting
    too deep for the scanner counts as malformed.
    """
    values: list = [None] * len(PAYLOAD_FIELDS)
    if text is None:
        return True, values, 0
    mask = 0
    decoder = decoder or _decoder()
    try:
        i = _skip_ws(text, 0)
        if i >= len(text) or text[i] != "{":
            raise ValueError("not an object")
        i = _skip_ws(text, i + 1)
        if i < len(text) and text[i] == "}":
            i += 1
        else:
            while True:
                if i >= len(text) or text[i] != '"':
                    raise ValueError("expected key")
                key, i = scanstring(text, i + 1, True)
                i = _skip_ws(text, i)
                if i >= len(text) or text[i] != ":":
                    raise ValueError("expected colon")
                i = _skip_ws(text, i + 1)
                value, end = decoder.raw_decode(text, i)
                pos = _FIELD_POS.get(key)
                if pos is not None:
                    mask |= 1 << pos
                    if value is None:
                        values[pos] = None
                    elif isinstance(value, str):
                        values[pos] = value
                    else:
                        values[pos] = text[i:end]
                i = _skip_ws(text, end)
                if i < len(text) and text[i] == ",":
                    i = _skip_ws(text, i + 1)
                    continue
                if i < len(text) and text[i] == "}":
                    i += 1
                    break
                raise ValueError("expected , or }")
        if _skip_ws(text, i) != len(text):
            raise ValueError("trailing text")
    except (ValueError, IndexError, RecursionError):
        return True, [None] * len(PAYLOAD_FIELDS), 0
    return False, values, mask


def _clean(value):
    # Lone surrogates cannot be encoded to UTF-8; keep the rest of the text.
    if isinstance(value, str):
        try:
            value.encode("utf-8")
        except UnicodeEncodeError:
            return value.encode("utf-8", "replace").decode("utf-8")
    return value


PARSED_TYPE = T.StructType(
    [T.StructField("malformed", T.BooleanType())]
    + [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
    + [T.StructField("key_mask", T.IntegerType())]
)


@F.pandas_udf(PARSED_TYPE)
def _parse_payload_batch(payloads: pd.Series) -> pd.DataFrame:
    rows, decoder = [], _decoder()
    for text in payloads:
        malformed, values, mask = parse_top_level(text, decoder)
        rows.append([malformed] + [_clean(v) for v in values] + [mask])
    return pd.DataFrame(rows, columns=PARSED_TYPE.fieldNames())


# Marked non-deterministic only so the optimizer never copies the call into pushed-down
# filters: each payload is parsed exactly once.
_parse_once = _parse_payload_batch.asNondeterministic()


def parse_payload_struct(payload: Column) -> Column:
    """Struct of ``malformed``, the nine field texts and ``key_mask`` (bit i: field i present)."""
    return _parse_once(payload)


def present_keys_from_mask(mask: Column) -> Column:
    """The present payload keys, in payload field order, from a ``key_mask`` column."""
    return F.array_compact(F.array(*[
        F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.lit(name))
        for i, name in enumerate(PAYLOAD_FIELDS)
    ]))
