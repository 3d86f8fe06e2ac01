"""Transaction families: connected components of codes linked by shared transaction ids.

Most families are one transaction id with its codes (a sale and its
reversals). Only ids that share a code with another id can chain into larger
families, so the graph is split:

* simple part: ids none of whose codes belong to another id; the family is
  the id's code set, solved by one aggregation;
* linked part: ids touching a code that several ids share. Each id links its
  codes to the smallest of them, and the families are the connected components
  of these links, however long a chain is.

Codes that never carry a transaction id form families of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.session import checkpoint_dir


def transaction_families(txn_fact: DataFrame) -> DataFrame:
    """One row per code: family id (smallest code of the family), family size and distinct ids."""
    spark = txn_fact.sparkSession
    checkpoint_dir(spark)
    edges = (
        txn_fact.where(F.col("transaction_code").isNotNull() & F.col("transaction_id").isNotNull())
        .select("transaction_code", "transaction_id")
        .distinct()
        .checkpoint(eager=True)
    )
    shared_codes = edges.groupBy("transaction_code").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") > 1)
    linked_ids = edges.join(shared_codes, "transaction_code", "left_semi").select("transaction_id").distinct()
    linked_edges = edges.join(linked_ids, "transaction_id", "left_semi")
    simple_edges = edges.join(linked_ids, "transaction_id", "left_anti")

    simple = simple_edges.groupBy("transaction_id").agg(F.min("transaction_code").alias("label"))
    simple_labels = simple_edges.join(simple, "transaction_id").select("transaction_code", "label")
    smallest = linked_edges.groupBy("transaction_id").agg(F.min("transaction_code").alias("smallest"))
    links = linked_edges.join(smallest, "transaction_id").select("transaction_code", "smallest")
    linked_labels = connected_components(links).toDF("transaction_code", "label")

    codes = txn_fact.where(F.col("transaction_code").isNotNull()).select("transaction_code").distinct()
    labels = codes.join(simple_labels.unionByName(linked_labels), "transaction_code", "left").select(
        "transaction_code", F.coalesce(F.col("label"), F.col("transaction_code")).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    ids = edges.join(labels, "transaction_code").groupBy("label").agg(F.count_distinct("transaction_id").alias("n_ids"))
    return (
        labels.join(sizes, "label")
        .join(ids, "label", "left")
        .select(
            "transaction_code",
            F.col("label").alias("family_id"),
            "family_size",
            F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        )
    )
