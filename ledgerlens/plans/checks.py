"""Data-quality checks on margin targets and merchant segmentation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators.frames import month_window, null_or_below, order_findings

# Merchants whose movements the target check watches by default.
WATCHED_MERCHANTS = ("76354120-7", "96812450-1", "77019384-2", "99573210-6", "76880015-4")
# Movement types the target check leaves out: reversals and chargebacks.
EXCLUDED_TYPES = (
    "ANULACION_TIPO_A",
    "ANULACION_TIPO_B",
    "REVERSA_TIPO_C",
    "CONTRACARGO_TIPO_A",
    "CONTRACARGO_TIPO_B",
)


def target_rows(transacciones: DataFrame, objetivos: DataFrame) -> DataFrame:
    """Movements with their targets (left join; repeated target ids multiply the movement)."""
    return transacciones.join(objetivos.select("id", "objetivo"), "id", "left")


def invalid_targets(transacciones: DataFrame, objetivos: DataFrame, year: int = 2025, month: int = 6,
                    as_of: dt.date | None = dt.date(2025, 6, 20), merchants: Sequence[str] | None = WATCHED_MERCHANTS,
                    excluded_types: Sequence[str] = EXCLUDED_TYPES, threshold: int = 1,
                    numbered: bool = True) -> DataFrame:
    """Merchant-days of the month with movements whose target is missing or below ``threshold``.

    ``merchants=None`` checks every merchant. Filters on the movement side run
    before the join so only the window's movements shuffle.
    """
    tx = transacciones
    if year is not None:
        tx = month_window(tx, "fecha_tx", year, month, as_of)
    if merchants is not None:
        tx = tx.where(F.col("id_comercio").isin(*merchants))
    tx = tx.where(F.col("tipo_tx").isNotNull() & ~F.col("tipo_tx").isin(*excluded_types))
    rows = target_rows(tx, objetivos).where(null_or_below("objetivo", threshold))
    agg = rows.groupBy("id_comercio", C.period_label("fecha_tx", "day").alias("periodo")).agg(
        F.sum("objetivo").cast("decimal(38,4)").alias("objetivo"),
        F.count("codigo_tx").alias("cantidad_tx"),
    )
    agg = agg.withColumn("section", F.when(F.col("objetivo").isNull(), F.lit("null")).otherwise(F.lit("below")))
    if not numbered:
        return agg
    return order_findings(agg, ["periodo", "id_comercio"])


@dataclass(frozen=True)
class ExpectedSetup:
    """Segmentation every watch-listed merchant should carry; only the class is compared."""

    clasificacion: str = "Grandes Comercios"
    ceco: int = 0
    segmentacion: str = "SEGMENTO X"
    segmentacion_general: str = "GENERAL"


SEGMENT_COLUMNS = ("rut_comercio", "clasificacion_final", "ceco_final", "segmentacion_final", "segmentacion_final_general")


def misclassified_merchants(segmentacion: DataFrame, lista_comercios: DataFrame,
                            expected: ExpectedSetup = ExpectedSetup()) -> DataFrame:
    """Distinct segmentation rows of listed merchants whose class differs (exact text) from the expected one."""
    watched = segmentacion.join(lista_comercios.select("rut_comercio"), "rut_comercio", "left_semi")
    wrong = watched.where(F.col("clasificacion_final") != F.lit(expected.clasificacion))
    rows = wrong.select(*SEGMENT_COLUMNS).distinct().withColumns(
        {
            "expected_clasificacion": F.lit(expected.clasificacion),
            "expected_ceco": F.lit(expected.ceco).cast("int"),
            "expected_segmentacion": F.lit(expected.segmentacion),
            "expected_segmentacion_general": F.lit(expected.segmentacion_general),
        }
    )
    return order_findings(rows, list(SEGMENT_COLUMNS))
