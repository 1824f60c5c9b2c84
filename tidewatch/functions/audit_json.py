"""Canonical JSON text of an audit row, as the hash chain defines it.

Keys sorted, separators ", " and ": ", non-ASCII escaped as \\uXXXX, the three
JSON columns embedded as parsed objects.  This is a vectorised (Arrow batch)
helper: JSON re-serialisation with Python's exact float and escape rules has
no JVM counterpart, and everything around it (hashing, ordering, joins) stays
in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

TEXT_FIELDS = ["actor", "actor_role", "action", "created_at", "entity_id", "entity_type", "reason", "request_id"]
JSON_FIELDS = {"new_state": "new_state_json", "payload": "payload_json", "previous_state": "previous_state_json"}


def parse_object(text):
    """The parsed JSON object, or None when the text is not a JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def canonical_text(row: dict) -> str | None:
    doc = {k: row[k] for k in TEXT_FIELDS}
    for key, col in JSON_FIELDS.items():
        obj = parse_object(row[col])
        if obj is None:
            return None
        doc[key] = obj
    return json.dumps(doc, sort_keys=True, ensure_ascii=True)


@pandas_udf(StringType())
def _canonical_udf(actor: pd.Series, actor_role: pd.Series, action: pd.Series, created_at: pd.Series,
                   entity_id: pd.Series, entity_type: pd.Series, reason: pd.Series, request_id: pd.Series,
                   new_state_json: pd.Series, payload_json: pd.Series, previous_state_json: pd.Series) -> pd.Series:
    names = [*TEXT_FIELDS, *JSON_FIELDS.values()]
    cols = [actor, actor_role, action, created_at, entity_id, entity_type, reason, request_id, new_state_json,
            payload_json, previous_state_json]
    cols = [c.astype(object).where(c.notna(), None) for c in cols]
    return pd.Series([canonical_text(dict(zip(names, row))) for row in zip(*cols)], dtype=object)


def canonical_json(prefix: str = "") -> Column:
    """Column: canonical text of the row, NULL when a JSON column is not an object."""
    cols = [F.col(prefix + c) for c in TEXT_FIELDS + ["new_state_json", "payload_json", "previous_state_json"]]
    return _canonical_udf(*cols)


def chain_hash(prev: Column, canonical: Column) -> Column:
    """Lower-case hex SHA-256 of prev + '|' + canonical text."""
    return F.sha2(F.concat(prev, F.lit("|"), canonical), 256)
