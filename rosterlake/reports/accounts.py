"""Entity resolution: link ids that belong to the same person by shared emails and phones."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from rosterlake import storage
from rosterlake.operators.blocked import BlockedWindow
from rosterlake.operators.components import connected_components


def contacts(versions: DataFrame) -> DataFrame:
    """Return a normalized ``(id, contact)`` row for each valid email and phone number.

    Only emails contain an ``@``, so the two contact types cannot collide.
    """
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    valid_contacts = array(
        when(col("email").contains("@"), email),
        when(col("phone").rlike("[1-9]"), regexp_replace("phone", "[^0-9]", "")),
    )
    return versions.select("id", explode(valid_contacts).alias("contact")).dropna()


def link_accounts(versions: DataFrame) -> DataFrame:
    """Cluster ids by shared contacts and return each id with its cluster's minimum id and size.

    Clusters are connected components. Ids that share a contact are linked only to the minimum id
    with that contact, so a shared email produces one edge per id instead of one per pair.
    """
    user_contacts = contacts(versions)
    hubs = user_contacts.groupBy("contact").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    shared_contacts = storage.materialize(
        hubs.filter(col("hub") != col("last")).drop("last"), "contacts"
    )
    edges = user_contacts.join(shared_contacts, "contact").filter(
        col("id") != col("hub")
    )
    components = connected_components(
        edges.select("hub", col("id").alias("node"))
    ).toDF("id", "root")
    cluster_window = BlockedWindow.by_hash(components, ["root"], "id")
    clusters = cluster_window.apply(
        components,
        cluster_id=cluster_window.total(F.min("id"), F.min),
        cluster_size=cluster_window.total(count("*"), F.sum),
    )
    ids = versions.select("id").distinct()
    return ids.join(clusters, "id", "left").select(
        "id",
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
