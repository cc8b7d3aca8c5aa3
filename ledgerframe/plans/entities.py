"""Party records that stand for the same legal entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.components import connected_components, links_by_key
from ledgerframe.operators.shaping import conform
from ledgerframe.sources.tables import Tables

DUPLICATES_COLUMNS = "party_id bigint, entity_id bigint, entity_size bigint, party_kinds array<string>"


def duplicate_parties(t: Tables) -> DataFrame:
    """Every party record with its entity: records that share a tax number or a name, directly or through others.

    Tax numbers compare by their digits, names in lower case with single spaces; blank ones link nothing.  The entity is
    named by its lowest party_id, so one supplier entered twice, or a customer who is also a supplier, can be merged.
    """
    tax = F.regexp_replace("tax_no", "[^0-9]", "")
    name = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    keys = F.array(*[F.when(k != "", F.concat(F.lit(kind), k)) for kind, k in (("tax:", tax), ("name:", name))])
    links = links_by_key(t.parties.select(F.col("party_id").alias("node"), F.explode(keys).alias("key")))
    roots = connected_components(links).withColumnRenamed("node", "party_id")
    parties = t.parties.select("party_id", "party_kind").join(roots, "party_id", "left").select(
        "party_id", "party_kind", F.coalesce("root", "party_id").alias("entity_id")
    )
    entities = parties.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("entity_size"), F.sort_array(F.collect_set("party_kind")).alias("party_kinds")
    )
    return conform(parties.join(entities, "entity_id"), DUPLICATES_COLUMNS)


def party_duplicates(spark: SparkSession, source) -> DataFrame:
    return duplicate_parties(Tables.of(spark, source))
