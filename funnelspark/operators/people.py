"""People who were entered more than once with a misspelt name or email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions import text
from funnelspark.operators.graph import components
from funnelspark.session import scratch_folder, stored


def shortened(scope: Column, value: Column) -> Column:
    """`value` and all it becomes by dropping one character: (key, other, place, letter) for each.

    `key` and `other` are hashes, of 96 bits together, of the scope and what is left. `place` and `letter` tell the
    dropped character; the whole text has place 0 and no letter.
    """
    def left(text: Column, place: Column, letter: Column) -> Column:
        return F.struct(F.xxhash64(scope, text).alias("key"), F.hash(scope, text).alias("other"), place.alias("place"),
                        letter.alias("letter"))

    length = F.length(value)
    dropped = F.transform(F.sequence(F.lit(1), length), lambda at: left(
        F.concat(value.substr(F.lit(1), at - 1), value.substr(at + 1, length)), at, F.ascii(value.substr(at, F.lit(1)))))
    return F.concat(F.array(left(value, F.lit(0), F.lit(None).cast("int"))), dropped)


def similar_links(values: DataFrame) -> DataFrame:
    """Links (a, b) that join the contacts of `values` (contact_id, scope, value) with values at most one edit apart.

    Only values of one scope are compared. Equal values are collapsed first, so one that a great many contacts share
    costs no more than any other. Two values one edit apart leave the same text when the right character is dropped:
    the same place in both if one was replaced, neighbouring places and the same character if two were swapped, none in
    the shorter one if one was added. No pairs are formed: each value is linked to one other of each kind. A value of n
    characters is sent out as n + 1 rows of five numbers.
    """
    spark = values.sparkSession
    own = values.select("contact_id", F.struct("scope", "value").alias("text"))
    firsts = stored(own.groupBy("text").agg(F.min("contact_id").alias("first")), scratch_folder(spark, "values"))
    equal = own.join(firsts, "text").select(F.col("contact_id").alias("a"), F.col("first").alias("b"))

    left = Window.partitionBy("key", "other")
    before = Window.partitionBy("key", "other", "letter").orderBy("place")
    shared = (firsts.select("first", F.inline(shortened(F.col("text.scope"), F.col("text.value"))))
              .select("*", F.min("first").over(left).alias("low"), F.max("first").over(left).alias("high"),
                      F.min(F.when(F.col("place") == 0, F.col("first"))).over(left).alias("shorter"))
              .where("low != high"))
    alike = Window.partitionBy("key", "other", "place")
    neighbour = F.lag("place").over(before) == F.col("place") - 1
    near = shared.select("first", "shorter", F.min("first").over(alike).alias("replaced"),
                         F.when(neighbour, F.lag("first").over(before)).alias("swapped"))
    return equal.union(near.select("first", F.explode(F.array("shorter", "replaced", "swapped")))).where("a != b")


def similar_leads(contacts: DataFrame) -> DataFrame:
    """Contacts of people with several entries: (contact_id, surviving_id, entries).

    Two contacts match when their emails are at most one edit apart, or their full names within the same account. Case
    and white space at the ends count for nothing; an empty value, or a missing account, matches nobody. Matches link
    further contacts to the same person. The contact created first survives, on a tie the one with the lowest id.
    """
    name = text.folded(F.concat(text.folded("first_name"), F.lit(" "), text.folded("last_name")))
    emails = contacts.select("contact_id", F.lit(None).cast("long").alias("scope"), text.folded("email").alias("value"))
    names = contacts.where("account_id IS NOT NULL").select("contact_id", F.col("account_id").alias("scope"),
                                                            name.alias("value"))
    links = similar_links(emails.where("value != ''")).union(similar_links(names.where("value != ''")))
    found = stored(components(links), scratch_folder(contacts.sparkSession, "people"))
    entries = found.join(contacts.select("contact_id", "created_date"), F.col("node") == F.col("contact_id"))
    people = entries.groupBy("component").agg(
        F.min(F.struct("created_date", "contact_id"))["contact_id"].alias("surviving_id"), F.count("*").alias("entries"))
    return found.join(people, "component").select(F.col("node").alias("contact_id"), "surviving_id", "entries")
