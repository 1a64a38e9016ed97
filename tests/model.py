"""A plain-Python model of the pipeline's rules, used as a brute-force check.

It reads the same Parquet tables with pyarrow and applies the rules one
message at a time with the standard ``json`` module, so it shares no code
with the Spark operators.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

THRESHOLD = 500.0


def _reject_constant(name):
    raise ValueError(f"bare {name}")


def parse_object(text: str):
    """The JSON object of a text, or None; the second item is the rejection reason."""
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None, "not_json"
    if not isinstance(value, dict):
        return None, "not_object"
    return value, None


def decode(value: bytes | None, lenient: bool = False):
    """(object or None, reason or None) for a message payload."""
    if value is None:
        return None, "null_value"
    if lenient:
        text = value.decode("utf-8", errors="replace")
    else:
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            return None, "not_utf8"
    return parse_object(text)


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_messages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    return sorted(seen.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def group_key(obj: dict):
    if "id_transacao" not in obj or obj["id_transacao"] is None:
        return None
    v = obj["id_transacao"]
    return v if isinstance(v, str) else json.dumps(v)


def merged_history(folder: str) -> dict:
    """{id: document} after merging every usable message into the export."""
    docs = {}
    for d in load(folder, "history_docs"):
        docs[d["id_transacao"]] = json.loads(d["document"])
    for m in distinct_messages(load(folder, "sales_topic")):
        obj, _ = decode(m["value"])
        if obj is None:
            continue
        key = group_key(obj)
        doc = docs.setdefault(key, {})
        for k, v in obj.items():
            if k != "id_transacao":
                doc[k] = v
    return docs


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def instant(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    return datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(timezone.utc)


def current_transactions(folder: str) -> dict:
    """{id: (id_cliente, amount, categoria, event_time)} for non-null ids."""
    out = {}
    for key, doc in merged_history(folder).items():
        if key is None:
            continue
        c = doc.get("id_cliente")
        if isinstance(c, bool):
            cust = None
        elif isinstance(c, int):
            cust = c
        elif isinstance(c, str) and c.strip().isdigit() and c.strip().isascii():
            cust = int(c.strip())
        else:
            cust = None
        a = doc.get("valor_total")
        amount = float(a) if is_number(a) else None
        cat = doc.get("categoria") if isinstance(doc.get("categoria"), str) else None
        out[key] = (cust, amount, cat, instant(doc.get("timestamp")))
    return out


def lenient_amount(obj: dict):
    try:
        return float(obj.get("valor_total", 0))
    except (ValueError, TypeError):
        return None


def py_text(v) -> str:
    return str(v)


def alert_store(folder: str, as_of: datetime) -> dict:
    """{alert_key: (five texts, expires_at)} live at ``as_of``."""
    store = {}
    for r in load(folder, "alert_keyspace"):
        store[r["alert_key"]] = (
            (r["id_transacao"], r["id_cliente"], r["valor_total"], r["categoria"], r["timestamp"]),
            r["expires_at"],
        )
    for m in distinct_messages(load(folder, "sales_topic")):
        obj, _ = decode(m["value"], lenient=True)
        if obj is None:
            continue
        amount = lenient_amount(obj)
        if amount is None or math.isnan(amount) or not amount > THRESHOLD:
            continue
        ident = obj.get("id_transacao", "desconhecido")
        fields = (
            str(ident),
            str(obj.get("id_cliente", "")),
            str(obj.get("valor_total", "")),
            str(obj.get("categoria", "")),
            str(obj.get("timestamp", "")),
        )
        store[f"fraude:{ident}"] = (fields, m["timestamp"] + timedelta(hours=24))
    return {k: v for k, v in store.items() if v[1] > as_of}


def revenue_by_category(docs) -> dict:
    """{label: (total rounded half-up to cents as str, count)} over documents."""
    from decimal import ROUND_HALF_UP, Decimal

    sums, counts = {}, {}
    for doc in docs:
        cat = doc.get("categoria")
        label = "Desconhecida" if cat is None else (cat if isinstance(cat, str) else json.dumps(cat))
        a = doc.get("valor_total")
        counts[label] = counts.get(label, 0) + 1
        sums.setdefault(label, Decimal(0))
        if is_number(a) and math.isfinite(a):
            sums[label] += Decimal(repr(a)) if isinstance(a, float) else Decimal(a)
    return {
        k: (str(sums[k].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), counts[k]) for k in counts
    }
