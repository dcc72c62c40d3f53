"""Schemas and column roles of the impression tables."""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_COLUMNS = (
    "id", "hour", "site_id", "site_domain", "site_category", "app_id", "app_domain",
    "app_category", "device_id", "device_ip", "device_model",
)
CODED_COLUMNS = (
    "C1", "banner_pos", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
)
LABEL = "click"
KEY = "id"

# Column order of a landed impression row.
IMPRESSION_COLUMNS = (
    "id", "click", "hour", "C1", "banner_pos", "site_id", "site_domain", "site_category",
    "app_id", "app_domain", "app_category", "device_id", "device_ip", "device_model",
    "device_type", "device_conn_type", "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
    "received_at",
)


def _type_of(name: str) -> T.DataType:
    if name == LABEL:
        return T.ByteType()
    if name == "received_at":
        return T.TimestampNTZType()
    if name in CODED_COLUMNS:
        return T.IntegerType()
    return T.StringType()


IMPRESSION_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in IMPRESSION_COLUMNS])
REQUEST_SCHEMA = T.StructType([f for f in IMPRESSION_SCHEMA.fields if f.name != LABEL])

# Categorical columns the models use, in slot order of the whole-table track.
MODEL_CATEGORICALS = (
    "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
    "app_category", "device_model", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
)
# Narrow categoricals: one-hot encoded on the sample track.
LOW_CARDINALITY = (
    "C1", "banner_pos", "site_category", "app_category", "device_type", "device_conn_type",
    "C15", "C16", "C18",
)
# Wide codes: target encoded on the sample track.
TARGET_ENCODED = ("C14", "C17", "C19", "C20", "C21")
# Wide publisher and device columns: indices only on the hybrid track.
WIDE_TEXT = ("site_id", "site_domain", "app_id", "app_domain", "device_model")
DROPPED_IDENTIFIERS = ("device_ip", "device_id")

# Modelling columns whose nulls make a row incomplete.
MODELLING_COLUMNS = (
    "click", "hour", "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
    "app_domain", "app_category", "device_model", "device_type", "device_conn_type",
    "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21",
)
