"""Declared schemas of the back-office tables and a typed Parquet reader.

Every input is read with a declared ``StructType``; nothing is inferred. The
reader selects the declared columns by name so a scan reads only those, and
Catalyst can prune further when a job projects fewer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlens.operators.frames import require_columns

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "settlements": _schema(
        ("transaction_code", StringType()),
        ("settlement_date", TimestampNTZType()),
        ("transaction_date", TimestampNTZType()),
        ("merchant_id", StringType()),
        ("store_id", StringType()),
        ("transaction_type", StringType()),
        ("card_brand", StringType()),
        ("issuer_name", StringType()),
        ("product_category", StringType()),
        ("is_installment", IntegerType()),
        ("gross_amount", MONEY),
        ("commission_amount", MONEY),
        ("variable_fee_rate", RATE),
        ("fixed_fee_rate", RATE),
        ("applied_exchange_rate", RATE),
    ),
    "txn_fact": _schema(
        ("transaction_code", StringType()),
        ("transaction_id", LongType()),
        ("card_present_flag", StringType()),
        ("mcc_code", StringType()),
        ("transaction_origin", StringType()),
        ("fee_percentage", RATE),
    ),
    "tariffs": _schema(
        ("source_file", StringType()),
        ("file_modified", TimestampNTZType()),
        ("merchant_identifier", StringType()),
        ("mcc_code", StringType()),
        ("card_brand", StringType()),
        ("product_category", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
        ("fee_card_present", RATE),
        ("fee_card_not_present", RATE),
    ),
    "liquidaciones": _schema(("id", LongType()), ("tipo_tx", StringType()), ("emisor", StringType())),
    "costos_marcas": _schema(
        ("id", LongType()),
        ("tarjeta_presente", StringType()),
        ("marca", StringType()),
        ("fecha_tx", TimestampNTZType()),
        ("monto_total", MONEY),
        ("tx_codigo", StringType()),
        *[(f"col_{i}", MONEY) for i in range(1, 11)],
    ),
    "costos_rechazadas": _schema(
        ("tx_codigo", StringType()),
        ("nacionalidad_tx", StringType()),
        ("tarjeta_presente", StringType()),
        ("tx_codigo_mandante", StringType()),
        ("tx_fecha_hora", TimestampNTZType()),
        ("tx_monto", MONEY),
        *[(f"col_{i}", MONEY) for i in range(1, 8)],
    ),
    "costos_checkin": _schema(
        ("tx_codigo", StringType()),
        ("nacionalidad_tx", StringType()),
        ("tarjeta_presente", StringType()),
        ("tx_codigo_mandante", StringType()),
        ("fecha_venta", TimestampNTZType()),
        ("tx_monto", MONEY),
        *[(f"col_{i}", MONEY) for i in range(1, 7)],
    ),
    "cargas_ventas": _schema(
        ("id", LongType()),
        ("costo_cargado_en", TimestampNTZType()),
        ("cabecera_cargada_en", TimestampNTZType()),
    ),
    "cargas_rechazos_checkin": _schema(("tx_codigo", StringType()), ("cargado_en", TimestampNTZType())),
    "transacciones": _schema(
        ("id", LongType()),
        ("id_comercio", StringType()),
        ("fecha_tx", TimestampNTZType()),
        ("codigo_tx", StringType()),
        ("tipo_tx", StringType()),
    ),
    "objetivos": _schema(("id", LongType()), ("objetivo", DecimalType(18, 4))),
    "segmentacion": _schema(
        ("rut_comercio", StringType()),
        ("clasificacion_final", StringType()),
        ("ceco_final", IntegerType()),
        ("segmentacion_final", StringType()),
        ("segmentacion_final_general", StringType()),
    ),
    "lista_comercios": _schema(("rut_comercio", StringType())),
    "export_cells": _schema(
        ("export_id", StringType()),
        ("row_idx", IntegerType()),
        ("anio", IntegerType()),
        ("semana", IntegerType()),
        ("column_name", StringType()),
        ("value", DoubleType()),
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with its declared schema; fails if the file lacks one of its columns."""
    schema = SCHEMAS[name]
    path = os.path.join(folder, f"{name}.parquet")
    require_columns(spark.read.parquet(path), schema.fieldNames())
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, dir).settlements``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
