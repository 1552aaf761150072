"""Accounts and web users that stand for the same customer.

Records are linked by keys they share, never compared in pairs, so a key that
millions share costs no more than its records.  Names may differ by a slip of
the pen: each name also stands under every spelling with one character left
out, so names meet if they are equal once each has lost at most one character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.session import ensure_checkpoint_dir

#: Names outside these lengths must agree in full: short ones differ by little, long ones have many spellings.
SPELLED_OUT = (6, 64)
# Words at the end of a company's name that tell its legal form.
LEGAL_FORMS = ["inc", "llc", "ltd", "co", "corp", "company"]


def spellings(name: Column) -> Column:
    """The name and, at most lengths, all that is left of it without one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(F.length(name).between(*SPELLED_OUT), F.array_union(F.array(name), shorter)).when(name != "", F.array(name))


def letters(text: Column) -> Column:
    """Letters and digits of a text in lower case."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")


def company(name: Column) -> Column:
    """Letters and digits of a company's name without its legal form."""
    return letters(F.regexp_replace(F.lower(name), rf"([\s,.]+({'|'.join(LEGAL_FORMS)}))+[\s.]*$", ""))


def linked(keys: DataFrame) -> DataFrame:
    """``id`` and ``first``, the smallest id reachable over shared keys, of each id that shares one.

    ``keys`` has rows (id, key).  All ids of a key are tied to its smallest.  Then
    each id takes the smallest id that its neighbours know, and what that one
    knows in turn, until nothing changes.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    shared = keys.groupBy("key").agg(F.min("id").alias("to"), F.max("id").alias("last")).where(F.col("to") < F.col("last")).select("key", "to")
    ties = keys.join(shared, "key").where(F.col("id") > F.col("to")).select("id", "to").distinct()
    ties = ties.union(ties.select("to", "id")).checkpoint()
    known = ties.groupBy("id").agg(F.least("id", F.min("to")).alias("first")).checkpoint()
    while True:
        heard = ties.join(known.select(F.col("id").alias("to"), "first"), "to").groupBy("id").agg(F.min("first").alias("heard"))
        nearer = known.join(heard, "id").select("id", F.col("first").alias("was"), F.least("first", "heard").alias("next"))
        known = nearer.join(known.select(F.col("id").alias("next"), "first"), "next") \
            .select("id", "first", (F.col("first") < F.col("was")).alias("moved")).checkpoint()
        if known.where("moved").isEmpty():
            return known.select("id", "first")


def same_person(web_user: DataFrame) -> DataFrame:
    """``id`` and ``first`` of users who share their e-mail address, or their phone number and name.

    Addresses are compared without case and without a tag after ``+``, phone
    numbers by their last ten digits before any extension.
    """
    mail = F.regexp_replace(F.lower(F.trim("user_name")), r"\+[^@]*@", "@")
    digits = F.regexp_replace(F.regexp_replace(F.lower("phone_number"), "[a-z#].*", ""), "[^0-9]", "")
    name = letters(F.concat("first_name", "last_name"))
    by_mail = web_user.where(F.col("user_name").contains("@")).select(F.col("user_id").alias("id"), F.concat(F.lit("mail "), mail).alias("key"))
    by_phone = web_user.where(F.length(digits) >= 10).select(F.col("user_id").alias("id"), F.right(digits, F.lit(10)).alias("phone"), F.explode(spellings(name)).alias("name"))
    return linked(by_mail.union(by_phone.select("id", F.concat_ws(" ", "phone", "name"))))


def same_customer(account: DataFrame, members: DataFrame) -> DataFrame:
    """``id`` and ``first`` of accounts with one company name that also share a designer or a person.

    ``members`` has rows (customer_number, person).  A name alone is no proof, and
    neither is a person: staff of a dealer may have an account of their own.
    """
    several = members.groupBy("person").agg(F.min("customer_number").alias("low"), F.max("customer_number").alias("high")).where("low < high").select("person")
    known_by = members.join(several, "person").select("customer_number", F.concat(F.lit("person "), "person").alias("proof")).distinct()
    designer = letters(F.col("designer_name"))
    known_by = known_by.union(account.where(designer != "").select("customer_number", F.concat(F.lit("designer "), designer)))
    names = account.select("customer_number", company(F.col("customer_name")).alias("name"))
    return linked(known_by.join(names, "customer_number").select(F.col("customer_number").alias("id"), "proof", F.explode(spellings(F.col("name"))).alias("name"))
                  .select("id", F.concat_ws(" ", "proof", "name").alias("key")))


def duplicate_accounts(account: DataFrame, web_user: DataFrame) -> DataFrame:
    """The customer that each account and web user stands for, so that orders and totals can be counted once.

    ``source`` is ``account`` or ``user``.  ``customer_number`` is the smallest
    account number of the customer; a user without an account takes that of the
    same person's other logins, and has none if they have none either.
    ``person_id`` is the smallest user_id of the person, NULL for accounts.
    ``is_duplicate`` marks records that stand for a smaller one of their source.
    """
    people = same_person(web_user).select(F.col("id").alias("user_id"), "first")
    users = web_user.select("user_id", "customer_number").join(people, "user_id", "left") \
        .select("user_id", "customer_number", F.coalesce("first", "user_id").alias("person_id"))
    members = users.where("customer_number is not null").select("customer_number", F.col("person_id").alias("person"))
    merged = same_customer(account, members).select(F.col("id").alias("customer_number"), "first")
    of_accounts = account.select("customer_number").join(merged, "customer_number", "left").select(
        F.lit("account").alias("source"), F.col("customer_number").alias("id"), F.coalesce("first", "customer_number").alias("customer_number"),
        F.lit(None).cast("long").alias("person_id"), F.col("first").isNotNull() & (F.col("first") < F.col("customer_number")))
    placed = users.join(merged, "customer_number", "left").select("user_id", "person_id", F.coalesce("first", "customer_number").alias("own"))
    elsewhere = placed.where("own is not null").groupBy("person_id").agg(F.min("own").alias("other"))
    of_users = placed.join(elsewhere, "person_id", "left").select(
        F.lit("user"), "user_id", F.coalesce("own", "other"), "person_id", F.col("person_id") < F.col("user_id"))
    return of_accounts.union(of_users).toDF("source", "id", "customer_number", "person_id", "is_duplicate")
