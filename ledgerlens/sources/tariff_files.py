"""The tariff store itself: a folder of CSV files, of which the newest one counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.frames import require_columns
from ledgerlens.sources import files
from ledgerlens.sources.tables import SCHEMAS

FEES = ("fee_card_present", "fee_card_not_present")
#: What the file said for each fee, for the owners of rows that cannot be read.
FEE_TEXTS = tuple(f"{name}_text" for name in FEES)


def read_newest(spark: SparkSession, folder: str, required: tuple[str, ...]) -> DataFrame:
    """The newest CSV file under ``folder`` in the form of the tariff table, with each fee's text beside it.

    Fails where there is no CSV file or it lacks one of the ``required``
    columns. Fees that are no numbers become NULL.
    """
    path = files.latest_file(spark, folder)
    text = require_columns(files.read_text_csv(spark, path), required)
    rows = text.withColumns({"source_file": F.lit(path), "file_modified": F.lit(None)} | {
        kept: F.col(name) for name, kept in zip(FEES, FEE_TEXTS)})
    schema = SCHEMAS["tariffs"]
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], *FEE_TEXTS)
